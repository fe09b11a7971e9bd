"""Claim CSV files held as lines: (source_file, line_no, line).

Landed files differ in column order (each file's header says it), quoting,
byte-order marks and line endings. Reading them by header means aligning each
file's columns by name, which Spark's CSV reader does only for one header per
read. Here every line is parsed with Spark expressions instead, and each data
line is joined with its own file's header (one row per file, broadcast), so files of any layout are read in one distributed pass.

Field rules: fields split at commas outside double quotes; enclosing quotes are
removed and doubled quotes become one; empty fields, quoted or not, are NULL;
nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.functions.parsing import DECIMAL_NUMBER, WHOLE_NUMBER
from rxledger.operators.cleaning import RAW_CLAIM_TEXT_COLUMNS
from rxledger.sources.folders import written_once

# One field: a run of characters other than commas and quotes, quoted
# segments (which may hold commas) and an unterminated quoted tail, followed by
# a comma or the end of the line. The possessive repeats never step back, so matching is
# linear in the line's length and needs no stack however long a field is.
_FIELD = r'((?:[^,"]++|"[^"]*+"|"[^"]*+\z)*+)(?:,|\z)'
# Quoted segments, including one left open at the end of the line.
_QUOTED = r'"[^"]*+(?:"|\z)'


def quoted(name: str) -> str:
    """A column name of any characters, as F.col takes it."""
    return "`" + name.replace("`", "``") + "`"


def line_text(line: Column | str) -> Column:
    """The line's content: without a leading U+FEFF or a trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(line, "^\\ufeff", ""), "\r\\z", "")


def raw_fields(text: Column) -> Column:
    """Fields of a line as written (quotes kept), split at commas outside quotes.

    The field count is one plus the commas left once quoted segments are
    removed; it also trims the empty match a regex search reports at the end
    of the line.
    """
    outside = F.regexp_replace(text, _QUOTED, "")
    count = F.length(outside) - F.length(F.regexp_replace(outside, ",", "")) + 1
    return F.slice(F.regexp_extract_all(text, F.lit(_FIELD), 1), 1, count)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; empty becomes NULL."""
    enclosed = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(enclosed, inner).otherwise(field)
    return F.nullif(value, F.lit(""))


def fields(text: Column) -> Column:
    """Parsed field values of a line (array of text, NULL for empty fields)."""
    return F.transform(raw_fields(text), unquote)


def field_count(text: Column) -> Column:
    """One plus the number of commas outside double quotes."""
    return F.size(raw_fields(text))


def _text_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)


def _decoded(path: str) -> Column:
    """A column of file paths as they are; Spark gives them URL-encoded, with a plus sign as it is."""
    return F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files under ``path`` (compressed ones included) as
    (source_file, line_no, line): the file's full path, and its lines numbered
    from 1 and split at line feeds, a carriage return left on its line. A leading
    byte-order mark is not part of the first line.

    Several tasks read a large file. A task knows the place of a line only within
    its own part of the file, so the lines are written once to the shared folder,
    and every part then starts counting where the parts before it end.
    """
    rows = written_once(
        _text_files(spark, path).select(
            _decoded("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("_part"),
            F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")),
        "landed-lines",
    )
    before = Window.partitionBy("_file").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(F.xxhash64("source_file").alias("_file"), F.col("_part").alias("_from")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    parts = parts.select("_file", "_from", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row per part of a file, so every task gets them all and no line is shuffled.
    numbered = rows.join(F.broadcast(parts), (F.xxhash64("source_file") == F.col("_file")) & (F.col("_part") == F.col("_from")))
    return numbered.select("source_file", (F.col("_row") + F.col("_shift") + 1).alias("line_no"), "line")


def _starts_run(numbers: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """True for a task's rows whose number is not 0 and differs from the row before."""
    last = 0
    for batch in numbers:
        yield (batch != 0) & (batch != batch.shift(fill_value=last))
        last = batch.iloc[-1] if len(batch) else last


def _read_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The lines after the first of every file under ``path`` as (source_file, line),
    and the files' headers as (source_file, _header), with URL-encoded paths.

    A file's first line is the first that a task reads of the part at the file's
    start. So no line numbers are needed, and only the headers are stored.
    """
    start = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")).otherwise(F.lit(0))
    # Marked as not deterministic, since it needs all rows in their order: Spark must not filter them before.
    first = F.pandas_udf(_starts_run, "boolean").asNondeterministic()(start)
    lines = _text_files(spark, path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"), first.alias("_first"))
    headers = lines.where("_first").select("source_file", fields(line_text("line")).alias("_header"))
    return lines.where("not _first").drop("_first"), written_once(headers, "csv-headers")


def read_claim_csv(spark: SparkSession, path: str, columns: Sequence[str] = RAW_CLAIM_TEXT_COLUMNS) -> DataFrame:
    """Landed claim CSV files read by each file's own header into ``columns``,
    all as text (see :func:`parse_claim_lines`), after ``source_file``, the file's full path."""
    rows, values = _aligned(*_read_files(spark, path), columns)
    return rows.select(_decoded("source_file").alias("source_file"), *values)


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV files of any columns as text, each read by its own header.

    The columns are those that any header names, in the order of the first file
    (by path) that has them. A column that a file lacks is NULL in its rows.
    """
    lines, headers = _read_files(spark, path)
    named = headers.select(_decoded("source_file").alias("file"), F.posexplode("_header").alias("at", "name")).where("name is not null")
    first = named.groupBy("name").agg(F.min(F.struct("file", "at")).alias("first")).orderBy("first")
    rows, values = _aligned(lines, headers, [row["name"] for row in first.collect()])
    return rows.select(*values)


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select(
        "source_file", fields(line_text("line")).alias("_header")
    )


def parse_claim_lines(
    lines: DataFrame, columns: Sequence[str] = RAW_CLAIM_TEXT_COLUMNS, well_formed_only: bool = False
) -> DataFrame:
    """Rows of the landed files, aligned by each file's header into ``columns``
    (all text): one row per non-empty line after line 1, keyed by
    (source_file, line_no). Missing trailing fields are NULL, extra fields are
    dropped, and a column the header lacks is NULL. ``well_formed_only`` leaves
    out the lines that :func:`malformed_lines` lists."""
    rows, values = _aligned(lines.where(F.col("line_no") > 1), _headers(lines), columns, well_formed_only)
    return rows.select("source_file", F.col("line_no").cast("int").alias("line_no"), *values)


def _aligned(
    body: DataFrame, headers: DataFrame, columns: Sequence[str], well_formed_only: bool = False
) -> tuple[DataFrame, list[Column]]:
    """The non-empty lines of ``body``, each with its file's header, and the values of ``columns`` in them."""
    body = body.withColumn("_text", line_text("line")).drop("line").where(F.col("_text") != "")
    body = body.withColumn("_values", raw_fields(F.col("_text"))).drop("_text")
    # Every task gets one row per file, with the columns' places only, so no line is shuffled.
    places = F.array(*[F.array_position("_header", name).cast("int") - 1 for name in columns])
    headers = headers.select("source_file", F.size("_header").alias("_width"), places.alias("_places"))
    joined = body.join(F.broadcast(headers), "source_file")
    if well_formed_only:
        joined = joined.where(F.size("_values") == F.col("_width"))
    # Only the fields a column needs are unquoted, as plain expressions.
    return joined, [
        unquote(F.get(F.col("_values"), F.get(F.col("_places"), F.lit(place)))).alias(name)
        for place, name in enumerate(columns)
    ]


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are empty or hold fewer or more fields than
    their file's header, with the reason and the field count."""
    headers = lines.where(F.col("line_no") == 1).select(
        "source_file", field_count(line_text("line")).alias("_width")
    )
    body = lines.where(F.col("line_no") > 1).select(
        "source_file", "line_no", "line", line_text("line").alias("_text")
    )
    counted = body.select(
        "source_file", "line_no", "line", "_text",
        F.when(F.col("_text") == "", F.lit(0)).otherwise(field_count(F.col("_text"))).alias("fields"),
    )
    joined = counted.join(F.broadcast(headers), "source_file")
    reason = (
        F.when(F.col("_text") == "", "empty")
        .when(F.col("fields") < F.col("_width"), "too_few_fields")
        .when(F.col("fields") > F.col("_width"), "too_many_fields")
    )
    return joined.select(
        "source_file", F.col("line_no").cast("int").alias("line_no"), reason.alias("reason"),
        F.col("fields").cast("int").alias("fields"), "line",
    ).where(F.col("reason").isNotNull())


def header_check(lines: DataFrame, expected: Sequence[str] = RAW_CLAIM_TEXT_COLUMNS) -> DataFrame:
    """Per file: whether its header names the expected columns in order
    (``ok``), in another order (``reordered``) or not (``mismatch``); whether it
    starts with a byte-order mark, whether any line ends with a carriage
    return, and how many lines follow the header."""
    per_file = lines.groupBy("source_file").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
    )
    names = F.split(line_text("_header"), ",", -1)
    want = F.array(*[F.lit(c) for c in expected])
    status = (
        F.when(names == want, "ok")
        .when(F.array_sort(names) == F.array_sort(want), "reordered")
        .otherwise("mismatch")
    )
    return per_file.select(
        "source_file",
        status.alias("status"),
        F.coalesce(F.col("_header").startswith("\ufeff"), F.lit(False)).alias("has_bom"),
        F.coalesce(F.col("crlf"), F.lit(False)).alias("crlf"),
        "data_lines",
    )


def infer_types(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Narrowest of int, bigint, double or string that fits every non-NULL value
    of each column; a column of only NULLs is string. One aggregation over the
    rows computes every column's flags, then the single result row is turned
    into one row per column."""
    checks = []
    for c in columns:
        v = F.col(quoted(c))
        whole = v.rlike(WHOLE_NUMBER)
        # NULL values give NULL flags, which bool_and skips.
        checks += [
            F.bool_and(F.when(v.isNotNull(), whole & v.try_cast("int").isNotNull())).alias(f"{c}__int"),
            F.bool_and(F.when(v.isNotNull(), whole & v.try_cast("bigint").isNotNull())).alias(f"{c}__bigint"),
            F.bool_and(F.when(v.isNotNull(), v.rlike(DECIMAL_NUMBER) | v.isin("NaN", "Infinity"))).alias(f"{c}__double"),
        ]
    flags = rows.agg(*checks)
    typed = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(f"{c}__int"), "int")
            .when(F.col(f"{c}__bigint"), "bigint")
            .when(F.col(f"{c}__double"), "double")
            .otherwise("string")
            .alias("inferred_type"),
        )
        for c in columns
    ]
    return flags.select(F.explode(F.array(*typed)).alias("_t")).select("_t.column_name", "_t.inferred_type")


# DuckDB statement over the landed lines that states what header_check returns.
HEADER_CHECK_SQL = """
WITH h AS (
  SELECT source_file,
         max(CASE WHEN line_no = 1 THEN line END) AS header,
         bool_or(suffix(line, chr(13))) AS crlf,
         count(*) FILTER (WHERE line_no > 1) AS data_lines
  FROM claim_csv_lines GROUP BY source_file),
n AS (SELECT *, string_split(regexp_replace(regexp_replace(header, '^' || chr(65279), ''), chr(13) || '$', ''), ',')
                AS names FROM h)
SELECT source_file,
       CASE WHEN names = ['npi', 'nppes_provider_last_org_name', 'nppes_provider_first_name', 'nppes_provider_city',
                          'nppes_provider_state', 'specialty_description', 'years_of_exp', 'drug_name',
                          'generic_name', 'bene_count', 'total_claim_count', 'total_30_day_fill_count',
                          'total_day_supply', 'total_drug_cost', 'service_month'] THEN 'ok'
            WHEN list_sort(names) = list_sort(['npi', 'nppes_provider_last_org_name', 'nppes_provider_first_name',
                          'nppes_provider_city', 'nppes_provider_state', 'specialty_description', 'years_of_exp',
                          'drug_name', 'generic_name', 'bene_count', 'total_claim_count', 'total_30_day_fill_count',
                          'total_day_supply', 'total_drug_cost', 'service_month']) THEN 'reordered'
            ELSE 'mismatch' END AS status,
       coalesce(starts_with(header, chr(65279)), false) AS has_bom, coalesce(crlf, false) AS crlf, data_lines
FROM n
"""
