"""Lenient JSON decoding and wire-name JSON encoding of topic payloads.

The decoder follows the rules of the producers' original reader:

* member names match the wire names case-sensitively; unquoted and
  single-quoted names are accepted, unknown members ignored, and a repeated
  name keeps its last value;
* missing or null numbers become 0, missing or null strings stay null;
* numbers may arrive as numeric strings; integer members accept whole values
  such as ``12.0`` but reject fractions; ``NaN`` is a valid double;
* a number sent where a string belongs becomes its decimal text.

A record is *bad* when its payload is null or empty, is not valid JSON, is
not a JSON object, holds a value that cannot be converted, or holds an
infinite number.  Bad records are not dropped silently: the decoder returns a
``reason`` column, so callers keep good rows and set the others aside.

Everything is expressed with Spark's JSON reader and built-in expressions and
works on batch and streaming DataFrames alike; the per-member conversions run
inside whole-stage code generation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options that give the lenient syntax described above.
_LENIENT = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

# Reasons, in the order in which they are checked.
EMPTY = "empty"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
BAD_VALUE = "bad_value"
NON_FINITE = "non_finite"

# Spark's JSON reader renders non-finite number tokens as quoted text when a
# member is read as a string; numeric strings arrive without quotes.
_NAN_TOKEN = '"NaN"'
_INF_TOKENS = ('"Infinity"', '"-Infinity"', '"+Infinity"')

# Ranges of whole doubles that fit, as [min, end): -2^63..2^63 and -2^31..2^31.
_LONG_MIN, _LONG_MAX = -9.223372036854775808e18, 9.223372036854775808e18
_INT_MIN, _INT_MAX = -2147483648.0, 2147483648.0


# Member that marks the end of a payload, with a value that no payload can know.
_END = "__end"
_END_MARK = uuid.uuid4().hex


def _wrapped(text: Column) -> Column:
    # The payload becomes the first of two elements of a list.  One parse then
    # tells a malformed document from a valid non-object one, and a payload that
    # closes the list, or adds to it, does not leave the end mark second and last.
    return F.concat(F.lit('{"v":['), text, F.lit(f',{{"{_END}":"{_END_MARK}"}}]}}'))


def _schema(members) -> T.StructType:
    inner = T.ArrayType(T.StructType([*members, T.StructField(_END, T.StringType())]))
    return T.StructType([T.StructField("v", inner), T.StructField("_corrupt", T.StringType())])


def _raw_schema(fields) -> T.StructType:
    return _schema([T.StructField(f.wire, T.StringType()) for f in fields])


def _probe(text: Column, wire: str, dtype: T.DataType) -> Column:
    """Non-null when member ``wire`` of the payload parses as ``dtype``."""
    return F.from_json(_wrapped(text), _schema([T.StructField(wire, dtype)]), _LENIENT)["v"][0][wire]


def _double(raw: str) -> str:
    """SQL cast of decimal text; the parser behind it would also take ``12d``, ``3f`` and ``0x1p3``."""
    foreign = f"lower(right(rtrim({raw}), 1)) IN ('d', 'f') OR instr(lower({raw}), 'x') > 0"
    return f"CASE WHEN {foreign} THEN NULL ELSE try_cast({raw} AS DOUBLE) END"


# Member conversions are written as SQL expressions: each is one call into
# the JVM, where building the same tree column by column would take hundreds.
_INF_LIST = ", ".join(f"'{t}'" for t in _INF_TOKENS)
_POS_INF = "CAST('Infinity' AS DOUBLE)"


def _sql_integral(r: str, e: str, d: str, kind: str) -> tuple[str, str]:
    """Value and status (SQL) of a long or int member from its casts."""
    target = "BIGINT" if kind == "long" else "INT"
    lo, hi = (_LONG_MIN, _LONG_MAX) if kind == "long" else (_INT_MIN, _INT_MAX)
    whole = f"(NOT isnan({d}) AND abs({d}) != {_POS_INF} AND {d} % 1 = 0 AND {d} >= {lo!r} AND {d} < {hi!r})"
    value = f"CASE WHEN {r} IS NULL THEN CAST(0 AS {target}) ELSE coalesce({e}, CASE WHEN {whole} THEN CAST({d} AS {target}) END) END"
    infinite = f"({r} IN ({_INF_LIST}) OR (NOT isnan({d}) AND abs({d}) = {_POS_INF}))"
    status = (
        f"CASE WHEN {r} IS NULL OR {e} IS NOT NULL OR coalesce({whole}, false) THEN CAST(NULL AS STRING) "
        f"WHEN coalesce({infinite}, false) THEN '{NON_FINITE}' ELSE '{BAD_VALUE}' END"
    )
    return value, status


def _sql_floating(r: str, d: str) -> tuple[str, str]:
    """Value and status (SQL) of a double member from its cast."""
    infinite = f"coalesce({r} IN ({_INF_LIST}) OR (NOT isnan({d}) AND abs({d}) = {_POS_INF}), false)"
    value = f"CASE WHEN {r} IS NULL THEN CAST(0.0 AS DOUBLE) WHEN NOT {infinite} THEN {d} END"
    status = (
        f"CASE WHEN {r} IS NULL THEN CAST(NULL AS STRING) WHEN {infinite} THEN '{NON_FINITE}' "
        f"WHEN {d} IS NULL THEN '{BAD_VALUE}' END"
    )
    return value, status


def _sql_text(r: str, x: str) -> tuple[str, str]:
    """Value and status (SQL) of a string member; ``x`` marks objects/arrays."""
    value = f"CASE WHEN {r} IN ('{_NAN_TOKEN}', {_INF_LIST}) THEN regexp_replace({r}, '\"', '') ELSE {r} END"
    status = f"CASE WHEN coalesce({x}, false) THEN '{BAD_VALUE}' END"
    return value, status


def _complete(parsed: Column) -> Column:
    """Whether a parse as plain texts holds the payload and the end mark, and nothing else."""
    parts = lambda p: p["_corrupt"].isNull() & (F.size(p["v"]) == 2) & F.get(p["v"], 1).contains(_END_MARK)
    return F.get(F.transform(F.array(parsed), parts), 0)


def decode_payloads(df: DataFrame, fields, payload_col: str = "payload") -> DataFrame:
    """Append the decoded members of ``fields`` and a ``reason`` column.

    ``reason`` is null for a good record and otherwise the first of
    ``empty``, ``malformed``, ``not_object``, ``bad_value`` and
    ``non_finite`` that applies.  Decoded columns of bad records are null.
    """
    payload = F.col(payload_col)
    text = payload.cast("string")
    parsed = F.from_json(_wrapped(text), _raw_schema(fields), _LENIENT)
    tmp, extra = "__parsed", "__extra"
    # The parse is emitted by a generator over a one-element array.  A filter
    # on decoded values can then not be pushed below the parse (which would
    # inline one copy of it per reference), so each payload is parsed once.
    out = df.select("*", F.explode(F.array(parsed)).alias(tmp))
    obj = F.get(F.col(tmp)["v"], 0)
    whole = (F.size(F.col(tmp)["v"]) == 2) & (F.get(F.col(tmp)["v"], 1)[_END] == _END_MARK)
    corrupt = F.when(F.col(tmp)["_corrupt"].isNotNull() | ~F.coalesce(whole, F.lit(False)), F.lit(True))

    # Rare-path checks that need a second parse run only for the rows that
    # need them, in their own generator, so the main projection below stays
    # free of interpreted expressions and is compiled by whole-stage codegen.
    # * A corrupt parse of the wrapped payload is either malformed JSON or a
    #   valid value of the wrong shape; a parse as plain text tells which.
    # * Objects and arrays in a string member arrive as their JSON text; a
    #   string that merely starts with a bracket must stay a string, so such
    #   members are re-parsed as a map or array to see which it really was.
    checks = [
        F.when(
            corrupt.isNotNull(),
            _complete(F.from_json(_wrapped(text), "v array<string>, _corrupt string", _LENIENT)),
        ).alias("shape_ok")
    ]
    for f in fields:
        if f.kind != "string":
            continue
        raw = obj[f.wire]
        checks.append(
            F.when(raw.startswith("{"), _probe(text, f.wire, T.MapType(T.StringType(), T.StringType())).isNotNull())
            .when(raw.startswith("["), _probe(text, f.wire, T.ArrayType(T.StringType())).isNotNull())
            .alias(f"structured_{f.wire}")
        )
    out = out.select("*", F.explode(F.array(F.struct(*checks))).alias(extra))
    ex = F.col(extra)

    # Stage the work so that every cast is computed once and each projection
    # stays small enough for the JIT: raw texts and casts, then per-member
    # values and statuses, then the record's reason, then the output.
    casts = []
    for f in fields:
        raw = f"get(`{tmp}`.v, 0).`{f.wire}`"
        c = f.column
        casts.append(F.expr(raw).alias(f"__r_{c}"))
        if f.kind in ("long", "int"):
            target = "BIGINT" if f.kind == "long" else "INT"
            casts.append(F.expr(f"try_cast({raw} AS {target})").alias(f"__e_{c}"))
            casts.append(F.expr(_double(raw)).alias(f"__d_{c}"))
        elif f.kind == "double":
            casts.append(
                F.expr(f"CASE WHEN {raw} = '{_NAN_TOKEN}' THEN CAST('NaN' AS DOUBLE) ELSE {_double(raw)} END").alias(f"__d_{c}")
            )
        else:
            casts.append(F.expr(f"`{extra}`.`structured_{f.wire}`").alias(f"__x_{c}"))
    out = out.select(
        *[F.col(c) for c in df.columns],
        corrupt.alias("__corrupt"),
        obj.isNull().alias("__no_object"),
        ex["shape_ok"].alias("__shape_ok"),
        *casts,
    )
    members = []
    for f in fields:
        c = f.column
        r = f"`__r_{c}`"
        if f.kind in ("long", "int"):
            v, st = _sql_integral(r, f"`__e_{c}`", f"`__d_{c}`", f.kind)
        elif f.kind == "double":
            v, st = _sql_floating(r, f"`__d_{c}`")
        else:
            v, st = _sql_text(r, f"`__x_{c}`")
        members += [F.expr(v).alias(f"__v_{c}"), F.expr(st).alias(f"__s_{c}")]
    out = out.select(
        *[F.col(c) for c in df.columns],
        "__corrupt",
        "__no_object",
        "__shape_ok",
        *members,
    )

    statuses = ", ".join(f"`__s_{f.column}`" for f in fields)
    reason = F.expr(
        f"CASE WHEN `{payload_col}` IS NULL OR octet_length(`{payload_col}`) = 0 THEN '{EMPTY}' "
        f"WHEN __corrupt IS NOT NULL AND NOT coalesce(__shape_ok, false) THEN '{MALFORMED}' "
        f"WHEN __corrupt IS NOT NULL OR __no_object THEN '{NOT_OBJECT}' "
        f"WHEN array_contains(array({statuses}), '{BAD_VALUE}') THEN '{BAD_VALUE}' "
        f"WHEN array_contains(array({statuses}), '{NON_FINITE}') THEN '{NON_FINITE}' END"
    )
    out = out.withColumn("reason", reason)
    good = F.col("reason").isNull()
    decoded = F.struct(
        F.col("reason").alias("reason"),
        *[F.when(good, F.col(f"__v_{f.column}")).alias(f.column) for f in fields],
    )
    # A last one-element generator keeps filters on the result (good rows,
    # a duration bound) above the decode instead of inlined into it.
    out = out.select(*[F.col(c) for c in df.columns], F.explode(F.array(decoded)).alias("__decoded"))
    return out.select(
        *[F.col(c) for c in df.columns],
        *[F.col("__decoded")[name].alias(name) for name in ["reason", *[f.column for f in fields]]],
    )


# ---------------------------------------------------------------- encoding

_NUMBER_TOKENS = ("NaN", "Infinity", "-Infinity")


def encode_json(fields, *, non_finite_members=()) -> Column:
    """JSON text of the decoded columns of ``fields`` under their wire names.

    Null strings are written as JSON null.  Spark writes non-finite doubles as
    quoted text; members named in ``non_finite_members`` get the bare tokens
    (``NaN``) the lenient reader expects instead.
    """
    js = F.to_json(
        F.struct(*[F.col(f.column).alias(f.wire) for f in fields]),
        {"ignoreNullFields": "false"},
    )
    if non_finite_members:
        names = "|".join(non_finite_members)
        tokens = "|".join(_NUMBER_TOKENS)
        js = F.regexp_replace(js, f'"({names})":"({tokens})"', '"$1":$2')
    return js
