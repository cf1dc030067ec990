"""Parsing raw lines of later extract files into typed rows.

Extract files arrive line by line (``extract_lines``).  Each data line is
split with built-in regular expressions (comma-separated, double-quote
quoting with doubled quotes inside), validated against its file's declared
schema, and typed.  A file with any invalid line contributes nothing; its
invalid lines go to a quarantine report.  The per-file verdict is an
aggregate (pre-aggregated per partition, so one huge file never lands whole in
one task) joined back with an anti join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.sources.csv_files import DATE_TEXT, INTEGER_TEXT
from strata.sources.schemas import VARCHAR_LIMIT, column_names, columns

# One CSV field: a quoted field with doubled quotes inside, or unquoted text
# without commas or quotes.  Possessive quantifiers keep matching linear.
_FIELD = r'"(?:[^"]|"")*+"|[^,"]*+'
LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
# Applied to "," + line: every field is preceded by a comma, so no match is empty.
TOKEN_PATTERN = rf",({_FIELD})"


@dataclass(frozen=True)
class ExtractKind:
    """One kind of extract file: its name prefix and declared columns."""

    name: str
    prefix: str
    columns: tuple[tuple[str, str], ...]


CUSTOMER_EXTRACT = ExtractKind(
    "customer",
    "source_crm/cust_info_",
    (
        ("cst_id", "bigint"),
        ("cst_key", "string"),
        ("cst_firstname", "string"),
        ("cst_lastname", "string"),
        ("cst_marital_status", "string"),
        ("cst_gndr", "string"),
        ("cst_create_date", "date"),
    ),
)

LOCATION_EXTRACT = ExtractKind("location", "source_erp/loc_a101_", (("cid", "string"), ("cntry", "string")))

EXTRACT_KINDS = (CUSTOMER_EXTRACT, LOCATION_EXTRACT)


def drop_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _unquote(token: Column) -> Column:
    """Quoted token -> its text (``""`` inside -> ``"``); unquoted empty -> NULL."""
    inner = F.substr(token, F.lit(2), F.length(token) - 2)
    return (
        F.when(token.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .when(token == F.lit(""), F.lit(None).cast("string"))
        .otherwise(token)
    )


def data_lines(lines: DataFrame, kind: ExtractKind) -> DataFrame:
    """Data lines of one kind of file: header and empty lines removed, CR dropped, fields split."""
    of_kind = lines.where(F.col("file_name").startswith(kind.prefix))
    cleaned = of_kind.withColumn("_line", drop_carriage_return(F.col("line")))
    data = cleaned.where((F.col("line_no") != 1) & (F.col("_line") != F.lit("")))
    tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col("_line")), F.lit(TOKEN_PATTERN), 1)
    return data.withColumn("_well_formed", F.col("_line").rlike(LINE_PATTERN)).withColumn("_tokens", tokens)


def typed_fields(df: DataFrame, kind: ExtractKind) -> DataFrame:
    """Unquote and type each field; add ``_valid`` and ``_reason``."""
    n = len(kind.columns)
    out = df.select(
        "*", *[_unquote(F.get(F.col("_tokens"), i)).alias(f"_t_{name}") for i, (name, _) in enumerate(kind.columns)]
    )
    problems = [
        F.when(~F.col("_well_formed"), F.lit("unbalanced quotes")),
        F.when(F.size("_tokens") != n, F.concat(F.lit(f"expected {n} fields, found "), F.size("_tokens").cast("string"))),
    ]
    typed = []
    for name, type_name in kind.columns:
        text = F.col(f"_t_{name}")
        if type_name == "bigint":
            value = F.trim(text).try_cast("bigint")
            bad = text.isNotNull() & ~(text.rlike(INTEGER_TEXT) & value.isNotNull())
            problems.append(F.when(bad, F.lit(f"{name} is not an integer")))
        elif type_name == "date":
            value = F.try_to_date(text, "yyyy-MM-dd")
            bad = text.isNotNull() & ~(text.rlike(DATE_TEXT) & value.isNotNull())
            problems.append(F.when(bad, F.lit(f"{name} is not a yyyy-mm-dd date")))
        else:
            value = text
            problems.append(F.when(F.length(text) > VARCHAR_LIMIT, F.lit(f"{name} over {VARCHAR_LIMIT} characters")))
        typed.append(value.alias(name))
    reason = F.concat_ws("; ", *problems)
    return out.select(
        "file_name",
        "line_no",
        "line",
        "received_at",
        *typed,
        (reason == F.lit("")).alias("_valid"),
        reason.alias("_reason"),
    )


def parse_extract(lines: DataFrame, kind: ExtractKind) -> DataFrame:
    """Every data line of one kind, typed, with its validity and reason."""
    return typed_fields(data_lines(lines, kind), kind)


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files holding at least one invalid data line (one row per file)."""
    per_file = parsed.groupBy("file_name").agg(F.count_if(~F.col("_valid")).alias("_bad"))
    return per_file.where(F.col("_bad") > 0).select("file_name")


def valid_file_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines of files without any invalid line.

    The rejected files are counted first (one row per file); when they fit the
    broadcast limit the anti join is a broadcast, otherwise it shuffles with
    the lines of very large files salted across tasks.
    """
    return without_rejected_files(parsed, rejected_files(parsed))


def without_rejected_files(rows: DataFrame, rejects: DataFrame) -> DataFrame:
    """Rows whose ``file_name`` is not among those of the rejects."""
    rejected = rejects.select(F.col("file_name").alias("_rejected_file")).distinct()
    return lookup_join(rows, rejected, "file_name", "_rejected_file", rejected.count(), row_bytes=128, how="left_anti")


def load_extract(lines: DataFrame, kind: ExtractKind) -> DataFrame:
    """Typed rows of every fully valid file of one kind: ``file_name, line_no`` + columns."""
    kept = valid_file_lines(parse_extract(lines, kind))
    return kept.select("file_name", "line_no", *[name for name, _ in kind.columns])


def extract_rejects(lines: DataFrame, kinds=EXTRACT_KINDS) -> DataFrame:
    """Quarantine report: every invalid data line with a short reason."""
    out = None
    for kind in kinds:
        bad = parse_extract(lines, kind).where(~F.col("_valid"))
        part = bad.select("file_name", "line_no", "line", F.col("_reason").alias("reason"))
        out = part if out is None else out.unionByName(part)
    return out


STREAM_COLUMNS = (
    "kind string, file_name string, line_no bigint, received_at timestamp_ntz, cst_id bigint, cst_key string, "
    "cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, "
    "cst_create_date date, cid string, cntry string"
)


def load_all_extracts(lines: DataFrame, kinds=EXTRACT_KINDS) -> DataFrame:
    """Loaded rows of every kind in one table, ``kind`` naming the file kind."""
    wanted = column_names(STREAM_COLUMNS)
    out = None
    for kind in kinds:
        kept = valid_file_lines(parse_extract(lines, kind))
        present = {name for name, _ in kind.columns}
        cols = []
        for c in wanted:
            if c == "kind":
                cols.append(F.lit(kind.name).alias("kind"))
            elif c in ("file_name", "line_no", "received_at") or c in present:
                cols.append(F.col(c))
            else:
                cols.append(F.lit(None).cast(_type_of(c)).alias(c))
        part = kept.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def _type_of(column: str) -> str:
    return dict(columns(STREAM_COLUMNS))[column]


def extract_file_status(lines: DataFrame, kinds=EXTRACT_KINDS) -> DataFrame:
    """One row per extract file: its kind, arrival, data and invalid line counts, and whether it loads.

    A file loads when none of its data lines is invalid; the counts agree with
    ``load_extract`` (rows of loaded files) and ``extract_rejects`` (invalid lines).
    """
    out = None
    for kind in kinds:
        files = (
            lines.where(F.col("file_name").startswith(kind.prefix))
            .groupBy("file_name")
            .agg(F.min("received_at").alias("received_at"))
        )
        counts = parse_extract(lines, kind).groupBy("file_name").agg(
            F.count(F.lit(1)).alias("_data"), F.count_if(~F.col("_valid")).alias("_invalid")
        )
        part = files.join(counts, "file_name", "left").select(
            "file_name",
            F.lit(kind.name).alias("kind"),
            "received_at",
            F.coalesce("_data", F.lit(0)).cast("bigint").alias("n_data_lines"),
            F.coalesce("_invalid", F.lit(0)).cast("bigint").alias("n_invalid_lines"),
        )
        out = part if out is None else out.unionByName(part)
    return out.withColumn("loaded", F.col("n_invalid_lines") == 0)
