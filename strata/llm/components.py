"""Connected components of a link table, as joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import settled
from strata.operators.joins import lookup_join


def _with_least(links: DataFrame) -> DataFrame:
    """Each link with the smallest neighbour of its ``high`` end, as ``least``.

    A node that very many others are linked to has its links spread over tasks.
    """
    least = settled(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")))
    return lookup_join(links, least, "high", "node", least.count(), row_bytes=32)


def _relinked(links: DataFrame) -> DataFrame:
    """One step: link every node's larger, then its smaller neighbours to the smallest of them."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    larger = _with_least(both).where(F.col("low") > F.col("high"))
    large = larger.select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
    pairs = F.array(
        F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
        F.struct(F.col("high"), F.col("least").alias("low")),
    )
    small = _with_least(settled(large.distinct())).select(F.explode(pairs).alias("link"))
    return small.select("link.*").where("high <> low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    ``links`` has two columns of one orderable type. Each round keeps the
    components and shortens the paths in them, until every node is linked to the
    smallest one directly. No node's neighbours are gathered in one task.
    """
    a, b = links.columns
    links = settled(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()
    )
    state = None
    while True:
        seen = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if seen[0] == 0 or seen == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state, links = seen, settled(_relinked(links))
