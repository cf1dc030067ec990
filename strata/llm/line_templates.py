"""Removal of recurring lines by a log-template tree.

Lines are filed in a tree of fixed depth: first by their number of tokens, then
by their leading tokens, with numbers masked. In a leaf that enough texts reach,
the tokens of a line that most texts have at their places are its template, and
the others are variable fields. How many may be fields is a share of the line, so
a field stays one however often its values recur in a large corpus. A line whose
template recurs in enough texts is dropped wherever it stands. Short lines have no
fields.

Tokens stand between single spaces. Equal texts count once, so copies of a
document don't make its lines recur. Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import WORD_PATTERN, free_name, others, settled
from strata.operators.joins import broadcast_if_small

#: Leading tokens that a leaf is found by.
LEADING_TOKENS = 2


def _lines(documents: DataFrame, least_tokens: int) -> DataFrame:
    """``key, line_no, line, leaf`` of lines that are not blank; ``key`` is the text's hash.

    Numbers are masked, but in lines under ``least_tokens`` tokens.
    """
    split = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = documents.select(F.xxhash64("text").alias("key"), split).where(F.col("line").rlike(WORD_PATTERN))
    tokens = F.size(F.split("line", " "))
    masked = F.when(tokens < least_tokens, F.col("line")).otherwise(F.regexp_replace("line", "[0-9]+", "0"))
    leaf = F.xxhash64(tokens, F.substring_index("line", " ", LEADING_TOKENS))
    return lines.withColumn("line", masked).withColumn("leaf", leaf)


def similar_lines(lines: DataFrame, least_texts: int, least_share: float, least_tokens: int) -> DataFrame:
    """``hash, template`` of the masked lines whose template may recur in enough texts.

    ``lines`` has those of well-filled leaves only. A text counts once for each of its
    wordings here, so templates may still turn out to stand in too few texts.
    """
    hashed = lines.select("key", "leaf", F.xxhash64("line").alias("hash"), "line")
    wordings = hashed.groupBy("key", "leaf", "hash").agg(F.first("line").alias("line"))
    wordings = settled(wordings.groupBy("leaf", "hash").agg(F.count("*").alias("count"), F.first("line").alias("line")))
    # From here on hashes stand for lines and tokens.
    split = F.split("line", " ")
    size = F.size(split)
    share = F.ceil(F.round(size * F.lit(least_share), 6)).cast("int")
    least_fixed = F.when(size < least_tokens, size).otherwise(share).alias("least_fixed")
    tokens = wordings.select("leaf", "hash", "count", least_fixed, F.posexplode(split).alias("place", "token"))
    tokens = tokens.withColumn("token", F.xxhash64("token"))
    common = tokens.groupBy("leaf", "place", "token").agg(F.sum("count").alias("texts")).where(F.col("texts") >= least_texts)
    # All lines of a leaf rank their tokens alike, so those of one template keep the same ones.
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("texts")).alias("rank"), "place", "token")))
    parts = tokens.join(common, ["leaf", "place", "token"]).groupBy("leaf", "hash").agg(
        F.first("count").alias("count"), F.first("least_fixed").alias("least_fixed"), ranked.alias("parts")
    )
    template = F.xxhash64("leaf", F.slice("parts", F.lit(1), F.col("least_fixed"))).alias("template")
    similar = settled(parts.where(F.size("parts") >= F.col("least_fixed")).select("hash", "count", template))
    likely = similar.groupBy("template").agg(F.sum("count").alias("texts")).where(F.col("texts") >= least_texts)
    return similar.join(likely, "template", "left_semi").select("hash", "template")


def without_recurring_lines(
    documents: DataFrame, least_texts: int = 10, least_share: float = 0.7, least_tokens: int = 4
) -> DataFrame:
    """Adds ``n_lines``, ``n_dropped`` and ``kept_text`` to the documents, in place of
    columns of that name.

    A line goes if at least ``least_texts`` different texts have its template, the
    ``least_share`` of its tokens that are most common at their places. Lines under
    ``least_tokens`` tokens have no fields, and go if they recur word for word. Blank
    lines stay. A NULL text has no lines and stays NULL.
    """
    lines = _lines(documents, least_tokens)
    slim = settled(lines.select("key", "line_no", "leaf", F.xxhash64("line").alias("hash")).distinct())
    leaves = settled(
        slim.select("key", "leaf").distinct().groupBy("leaf").count().where(F.col("count") >= least_texts).select("leaf")
    )
    small_leaves = broadcast_if_small(leaves, leaves.count(), row_bytes=16)
    filled = lines.join(small_leaves, "leaf", "left_semi")
    similar = settled(similar_lines(filled, least_texts, least_share, least_tokens))
    likely = settled(slim.join(broadcast_if_small(similar, similar.count(), row_bytes=24), "hash").select("key", "line_no", "template"))
    texts = likely.select("key", "template").distinct().groupBy("template").count()
    recurring = settled(texts.where(F.col("count") >= least_texts).select("template"))
    found = likely.join(broadcast_if_small(recurring, recurring.count(), row_bytes=16), "template", "left_semi")
    key, places = free_name(documents, "text_key"), free_name(documents, "gone_lines")
    # Written first, so that the join can split a text that very many documents share.
    by_text = settled(found.groupBy(F.col("key").alias(key)).agg(F.collect_list("line_no").alias(places)))
    joined = documents.withColumn(key, F.xxhash64("text")).join(by_text.hint("merge"), key, "left")
    split = free_name(documents, "text_lines")
    joined = joined.withColumn(split, F.split("text", "\n"))
    return joined.select(
        *others(documents, "n_lines", "n_dropped", "kept_text"),
        F.greatest(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.greatest(F.size(places), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col(places).isNull(), F.col("text")).otherwise(_kept(split, places)).alias("kept_text"),
    )


def _kept(lines: str, places: str) -> Column:
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(places))
    return F.array_join(F.transform(left, lambda place: F.get(F.col(lines), place)), "\n")
