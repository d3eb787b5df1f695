"""JSON message bodies: decoding topic values into typed columns and back.

Decoding rules (matching what a publisher writing pandas or Spark JSON emits):

* the value is UTF-8 JSON; field names match exactly (case-sensitive);
* a JSON number with a zero fraction (``1200.0``) fills an integer field, any
  other number or a non-number gives NULL for that field only;
* a string field takes JSON strings only; other values give NULL for that field;
* a NULL value, truncated JSON, an object followed by more text or text that is
  not an object gives NULL for every field, never an error, so one bad message
  cannot stop a stream.

Integer fields are parsed as doubles and narrowed afterwards, because Spark's
JSON reader rejects ``1200.0`` for an integer field and, worse, drops the whole
record when one integer field mismatches. String fields are parsed as variants,
which remember what kind of value they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: no single-quoted strings; malformed input yields NULLs, not errors.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_LONG_LIMIT = 2.0**63


def _parse_type(dt: T.DataType) -> T.DataType:
    if isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return T.DoubleType()
    if isinstance(dt, T.StringType):
        return T.VariantType()
    return dt


def _narrow(c: Column, dt: T.DataType) -> Column:
    """Keep a parsed value only when it is of the target type: a double that is
    integral and in range, or a text (Spark would turn any value into text)."""
    if isinstance(dt, T.StringType):
        return F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))
    if isinstance(dt, T.IntegerType):
        ok = (c == F.floor(c)) & (c >= F.lit(_INT_MIN)) & (c <= F.lit(_INT_MAX))
        return F.when(ok, c.cast("int"))
    if isinstance(dt, T.LongType):
        ok = (c == F.floor(c)) & (c > F.lit(-_LONG_LIMIT)) & (c < F.lit(_LONG_LIMIT))
        return F.when(ok, c.cast("long"))
    if isinstance(dt, (T.ShortType, T.ByteType)):
        lo, hi = (-(2**15), 2**15 - 1) if isinstance(dt, T.ShortType) else (-128, 127)
        ok = (c == F.floor(c)) & (c >= F.lit(lo)) & (c <= F.lit(hi))
        return F.when(ok, c.cast(dt))
    return c


def _parse_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, _parse_type(f.dataType), True) for f in schema.fields])


def _parse_object(text: Column, dt: T.DataType) -> Column:
    """The one JSON object that ``text`` holds, else NULL.

    Spark's reader stops after the first complete value and would not notice text
    behind it. So the text is parsed as the only element of an array and must end
    with the object. Text with ``}`` before ``]`` may close that array early: it
    must also parse as the only field of an object.
    """
    many = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(dt), JSON_OPTIONS)
    nested = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v map<string,string>", JSON_OPTIONS)
    whole = text.rlike(r"\}\s*$") & (~text.rlike(r"\}\s*\]") | nested["v"].isNotNull())
    return F.element_at(F.transform(F.array(many), lambda m: F.when(whole & (F.size(m) == 1), F.get(m, F.lit(0)))), 1)


def is_json_object(text: Column) -> Column:
    """True when the text parses as one JSON object (false for NULL)."""
    parsed = _parse_object(text, T.MapType(T.StringType(), T.StringType()))
    return F.coalesce(F.trim(text).startswith("{") & parsed.isNotNull(), F.lit(False))


def decode_messages(df: DataFrame, schema: T.StructType, keep: list[str] | tuple[str, ...] = (),
                    value: str = "value", key: str | None = None) -> DataFrame:
    """Decode a topic frame's ``value`` bytes into flat typed columns.

    ``keep`` lists topic columns to carry through (``partition``, ``offset``,
    ...); ``key``, when given, is carried as UTF-8 text under the same name.

    The JSON is parsed inside a generator (``inline_outer`` of a one-element
    array), so it is parsed exactly once per message: Catalyst does not push
    filters on the decoded fields through a generator, which would otherwise
    copy the parse into every field reference of the pushed condition.
    """
    parsed = _parse_object(F.col(value).cast("string"), _parse_schema(schema))
    front = [F.col(c) for c in keep]
    if key is not None:
        front.append(F.col(key).cast("string").alias(key))
    staged = df.select(*front, F.inline_outer(F.array(parsed)))
    carried = list(keep) + ([key] if key else [])
    return staged.select(*carried, *[_narrow(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def encode_json(columns: list[str] | None = None, keep_nulls: bool = False) -> Column:
    """JSON text of the named columns (all columns when None) as one object.

    ``keep_nulls`` writes NULL fields as JSON ``null`` instead of omitting them.
    """
    cols = [F.col(c) for c in columns] if columns else [F.col("*")]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false" if keep_nulls else "true"})


def encode_messages(df: DataFrame, columns: list[str] | None = None, key: str | None = None,
                    keep_nulls: bool = False) -> DataFrame:
    """Pack rows into ``(key, value)`` message columns; ``key`` is a column name
    cast to text, or None for keyless messages."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), encode_json(columns, keep_nulls).alias("value"))


def row_digest(*cols: str | Column) -> Column:
    """A 96-bit digest of several columns: ``xxhash64`` and Murmur3 ``hash``
    over the values and a mask of which are NULL (Spark's hashes skip NULLs,
    so without the mask ``(NULL, x)`` and ``(x, NULL)`` would collide).

    Native, vectorised and 12 bytes wide, so de-duplicating on it shuffles far
    less than the rows themselves; two distinct rows share a digest with
    probability about 2^-96.
    """
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    mask = F.concat_ws("", *[F.when(c.isNull(), "1").otherwise("0") for c in cs])
    return F.struct(F.xxhash64(*cs, mask).alias("h1"), F.hash(*cs, mask).alias("h2"))
