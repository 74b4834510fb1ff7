"""Parsing raw JSON-lines result files.

Lines arrive as text (one JSON result each) and may be padded with white
space, encoded more than once as a JSON string, truncated or empty. All
decoding is done with Spark's JSON functions against a declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probestats.sources.schemas import LINE_FIELDS

# Total JSON parses tried on one line: the line itself and up to two unwrappings.
MAX_PARSES = 3
# Nested fields that a schema may ask for as their JSON text.
NESTED_FIELDS = ("result", "resultset", "error")


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def _is_object(text: Column) -> Column:
    """``text`` (already trimmed) is one complete JSON object and nothing else; a key may occur twice.

    Spark's JSON functions ignore what follows the first value. As the only element of an array and the only
    field of an object at once, the text can't end either early.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    fields = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.coalesce(text.startswith("{") & text.endswith("}") & (F.size(elements) == 1) & (F.size(fields) == 1), F.lit(False))


def _unwrap(text: Column) -> Column:
    """The decoded content of a JSON string literal, trimmed; NULL for anything else."""
    return _trim(F.when(text.startswith('"'), F.get_json_object(text, "$")))


def parse_lines(lines: DataFrame, schema: T.StructType = LINE_FIELDS) -> DataFrame:
    """Add ``_object`` (the object text or NULL), ``_blank`` and the typed line fields.

    Each unwrapping level is its own column, computed once: a line is
    parsed as an object, else decoded as a JSON string and tried again, at
    most ``MAX_PARSES`` times in all. Fields of the wrong kind (a string
    where an integer belongs, a number or object where text belongs) come out
    NULL without discarding the rest of the record.
    """
    levels = [f"_t{i}" for i in range(MAX_PARSES)]
    x = lines.withColumn(levels[0], _trim(F.col("line")))
    for prev, cur in zip(levels, levels[1:]):
        x = x.withColumn(cur, F.when(~_is_object(F.col(prev)), _unwrap(F.col(prev))))
    obj = F.coalesce(*[F.when(_is_object(F.col(t)), F.col(t)) for t in levels])
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    kinds = T.StructType([T.StructField(name, T.VariantType()) for name in texts])
    return (x.withColumn("_object", obj)
             .withColumn("_blank", F.coalesce(F.col(levels[0]) == "", F.lit(True)))
             .withColumn("_fields", F.from_json(F.col("_object"), schema))
             .withColumn("_kinds", F.from_json(F.col("_object"), kinds))
             .drop(*levels))


def _typed_fields(schema: T.StructType, rename_origin: bool) -> Column:
    """The typed line fields as one struct."""
    def value(field: T.StructField) -> Column:
        found = F.col(f"_fields.`{field.name}`")
        if isinstance(field.dataType, T.StringType) and field.name not in NESTED_FIELDS:  # from_json would turn a number or object into its text
            return F.when(F.schema_of_variant(F.col(f"_kinds.`{field.name}`")) == "STRING", found)
        return found

    return F.struct(*[value(f).alias("origin" if rename_origin and f.name == "from" else f.name) for f in schema.fields])


def result_rows(parsed: DataFrame, carry: tuple[str, ...] = (), schema: T.StructType = LINE_FIELDS,
                rename_origin: bool = True) -> DataFrame:
    """Typed rows of the lines that yield a JSON object, plus the ``carry`` columns.

    The row is emitted by a generator over a zero- or one-element array; unlike
    a filter, which the optimizer would rewrite in terms of the whole
    unwrapping chain, it reads the object column computed once per line.
    """
    one = F.when(F.col("_object").isNotNull(), F.array(_typed_fields(schema, rename_origin)))
    return parsed.select("file_name", "line_no", *carry, F.inline(one))


def judged_lines(parsed: DataFrame, schema: T.StructType = LINE_FIELDS) -> DataFrame:
    """Every line once: its typed fields in ``result``, or its text in ``unreadable``; an empty line has neither."""
    readable = F.col("_object").isNotNull()
    return parsed.select("file_name", "line_no", F.when(readable, _typed_fields(schema, False)).alias("result"),
                         F.when(~readable & ~F.col("_blank"), F.col("line")).alias("unreadable"))


def unreadable_lines(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Non-empty lines that never yield an object, kept for inspection."""
    bad = F.when(F.col("_object").isNull() & ~F.col("_blank"), F.array(F.col("line")))
    return parsed.select("file_name", "line_no", *carry, F.explode(bad).alias("line"))
