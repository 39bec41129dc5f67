"""CSV exports: an untyped positional scan and typing into the raw schema.

Exports are UTF-8 CSV with one header line whose names are not checked;
fields bind by position. Fields holding a comma, quote or line break are
quoted, with quotes doubled. A line with the wrong number of fields fails
the scan (the parser runs in FAILFAST mode over every column, so no column
pruning can hide a short line). Quoted line breaks need ``multi_line``,
which makes each file one task; it is off by default so large files split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import LOAD_ORDER, SPECS

# Never produced by the exports, so an empty unquoted field is told apart
# from a missing one only by the parser's field count.
_NO_NULL_TEXT = "\u0000"


# Where a line stands: its file, the part of it that one task reads, and its place there.
LINE_PLACE = ("_file", "_part", "_line")


def read_csv_text(spark: SparkSession, path: str, n_fields: int, multi_line: bool = False, with_place: bool = False) -> DataFrame:
    """Read a CSV file or folder as ``n_fields`` string columns f1..fN, '' for empty fields.

    ``with_place`` adds the columns ``LINE_PLACE``, which order the lines as they stand in the files.
    """
    schema = ", ".join(f"f{i} string" for i in range(1, n_fields + 1))
    df = (spark.read.schema(schema).option("header", True).option("escape", '"').option("mode", "FAILFAST")
          .option("nullValue", _NO_NULL_TEXT).option("multiLine", multi_line).option("columnPruning", False).option("encoding", "UTF-8")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    place = (F.col("_metadata.file_name"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()) if with_place else ()
    return df.select(*[F.coalesce(F.col(f"f{i}"), F.lit("")).alias(f"f{i}") for i in range(1, n_fields + 1)],
                     *[c.alias(name) for c, name in zip(place, LINE_PLACE)])


def csv_scan(spark: SparkSession, folder: str, tables=None, multi_line: bool = False) -> DataFrame:
    """Every data line of ``<folder>/<table>.csv`` for each table: table_name, fields (array of text)."""
    names = [s.name for s in LOAD_ORDER] if tables is None else list(tables)
    frames = []
    for name in names:
        n = len(SPECS[name].columns)
        text = read_csv_text(spark, f"{folder.rstrip('/')}/{name}.csv", n, multi_line)
        frames.append(text.select(F.lit(name).alias("table_name"),
                                  F.array(*[F.col(f"f{i}") for i in range(1, n + 1)]).alias("fields")))
    return reduce(DataFrame.unionByName, frames)


def _typed(field: Column, data_type: str) -> Column:
    """Text to a raw column type; NULL when empty or unparsable. Decimals round half up."""
    if data_type == "date":
        return F.when(field != "", F.try_to_date(field, "yyyy-MM-dd"))
    if data_type == "string":
        return field
    return F.when(field != "", field.try_cast(data_type))


def typed_ingest(spark: SparkSession, path: str, table: str = "games", multi_line: bool = False, with_place: bool = False) -> DataFrame:
    """Type a table's CSV text by position into its raw schema, with ``ok`` per line.

    ``ok`` is false when any numeric or date field is empty or fails to parse;
    text fields stay text, an empty field being ''. ``with_place`` adds ``LINE_PLACE``.
    """
    spec = SPECS[table]
    text = read_csv_text(spark, path, len(spec.columns), multi_line, with_place)
    cols = [_typed(F.col(f"f{i}"), t).alias(c) for i, (c, t) in enumerate(spec.columns, start=1)]
    typed = text.select(*cols, *(LINE_PLACE if with_place else ()))
    checked = [F.col(c).isNotNull() for c, t in spec.columns if t != "string"]
    return typed.select("*", reduce(lambda a, b: a & b, checked).alias("ok"))


def write_csv_exports(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table as ``<folder>/<table>.csv`` in the export dialect (header, doubled quotes).

    Blanks around values are data (`` FR`` is not ``FR``), so the writer's
    default trimming is turned off.
    """
    for name, df in tables.items():
        (df.select(*SPECS[name].column_names).write.mode("errorifexists").option("header", True)
         .option("escape", '"').option("encoding", "UTF-8")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{folder.rstrip('/')}/{name}.csv"))
