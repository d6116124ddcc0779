"""Payload recovery: strict parsing, broken-JSON repair, wrapping, transport decoding, hints.

Every candidate repair is a Column expression and the first candidate that
parses as one JSON object wins, so rows whose message already parses never
evaluate the repairs. Decompression is the one step Spark has no function
for; it runs as an Arrow-batched UDF that sees only base64 bytes starting
with a gzip or zlib header.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salvage import policy as P
from salvage.functions.bind import let
from salvage.functions.json import kind, object_map, strict_json
from salvage.functions.relaxed_json import mend_object
from salvage.functions.text import WS_CLASS, norm_type, remove_controls, strip_ws
from salvage.policy import Policy

_JSON_WS_OBJECT = r"^[ \t\n\r]*\{"


def object_ok(text: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return text.rlike(_JSON_WS_OBJECT) & strict_json(text).isNotNull()


def text_parse_error(text: Column) -> Column:
    v = strict_json(text)
    return (
        F.when(text.isNull(), F.lit("unsupported_original_message_type"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(text.rlike(_JSON_WS_OBJECT), F.lit(None).cast("string"))
        .otherwise(F.lit("original_message_not_json_object"))
    )


def repair_broken_json(raw: Column) -> Column:
    """The object that object-like text was meant to be: struct(text, note), else null."""
    return F.when(strip_ws(raw).startswith("{"), mend_object(raw))


def _result(text: Column, notes: Column, error: Column) -> Column:
    return F.struct(text.alias("text"), notes.cast("array<string>").alias("notes"), error.alias("parse_error"))


def _wrap(key: str, v: Column) -> Column:
    return F.to_json(F.create_map(F.lit(key), v))


def recover_text(raw: Column, policy: Policy) -> Column:
    """Recovery of a non-transport message: struct(text of the object, notes, parse_error).

    Order: strict parse; then, with repair on, empty wrap, control-character
    removal (retrying the parse and the broken-JSON repair), broken-JSON
    repair, and wrapping of arrays and scalars.
    """
    none = F.array().cast("array<string>")
    ok = object_ok(raw)
    first_error = text_parse_error(raw)
    if not policy.enable_repair:
        return F.when(ok, _result(raw, none, F.lit(None).cast("string"))).otherwise(
            _result(F.lit(None).cast("string"), none, first_error)
        )
    blank = raw.isNull() | (strip_ws(raw) == "")
    san = remove_controls(raw, keep_tab_lf_cr=False)
    changed = san != raw
    san_rep = repair_broken_json(san)
    raw_rep = repair_broken_json(raw)
    v = strict_json(raw)
    k = kind(v)
    sanitized = F.lit("deserialization_repair_sanitized_json_control_chars")
    err_after = F.when(changed, text_parse_error(san)).otherwise(first_error)
    return (
        F.when(ok, _result(raw, none, F.lit(None).cast("string")))
        .when(blank, _result(F.lit('{"_empty_payload":true}'), F.array(F.lit("deserialization_repair_wrapped_empty_payload")), F.lit(None)))
        .when(changed & object_ok(san), _result(san, F.array(sanitized), F.lit(None)))
        .when(changed & san_rep.isNotNull(), _result(san_rep["text"], F.array(sanitized, F.concat(F.lit("deserialization_repair_"), san_rep["note"])), F.lit(None)))
        .when(raw_rep.isNotNull(), _result(raw_rep["text"], F.array(F.concat(F.lit("deserialization_repair_"), raw_rep["note"])), F.lit(None)))
        .when(k == "array", _result(_wrap("_array_payload", v), F.array(F.lit("deserialization_repair_wrapped_array_payload")), F.lit(None)))
        .when(v.isNotNull() & (k != "null"), _result(_wrap("_scalar_payload", v), F.array(F.lit("deserialization_repair_wrapped_scalar_payload")), F.lit(None)))
        .otherwise(_result(F.lit(None).cast("string"), none, err_after))
    )


# ---- transport decoding -------------------------------------------------------------------

_B64_STRICT = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def _pad(s: Column) -> Column:
    return F.concat(s, F.repeat(F.lit("="), (4 - F.length(s) % 4) % 4))


def base64_candidates(raw: Column) -> Column:
    """Decoded bytes of each distinct base64 reading: standard, re-padded, URL-safe (re-padded)."""
    def dec(t):
        return let(t, lambda x: F.when((x != "") & x.rlike(_B64_STRICT), F.try_to_binary(x, F.lit("base64"))))

    def item(b, path):
        return F.struct(b.alias("bytes"), F.lit(path).alias("path"))

    def readings(s, b1, b2, b3):
        b2 = F.when(~b2.eqNullSafe(b1), b2)
        b3 = F.when(~b3.eqNullSafe(b1) & ~b3.eqNullSafe(b2), b3)
        items = F.array(item(b1, "decoded_base64_standard"), item(b2, "decoded_base64_with_padding"), item(b3, "decoded_base64_urlsafe"))
        return F.when(s != "", F.filter(items, lambda x: x["bytes"].isNotNull()))

    def trimmed(text):
        ends = F.concat(F.substring(text, 1, 1), F.substring(text, -1, 1))
        return F.when(ends.rlike(WS_CLASS), F.regexp_replace(text, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")).otherwise(text)

    def read(s):
        every = F.struct(dec(s).alias("b1"), F.when(F.length(s) % 4 != 0, dec(_pad(s))).alias("b2"), dec(_pad(F.translate(s, "-_", "+/"))).alias("b3"))
        # The first character tells that most messages are no base64 text; they are not read to the end.
        return let(F.when(F.substring(s, 1, 1).rlike("[A-Za-z0-9+/_-]"), every), lambda b: readings(s, b["b1"], b["b2"], b["b3"]))

    # Each text and each reading of it is bound once: messages are long, and every use would trim and decode them anew.
    return let(raw, lambda text: let(trimmed(text), read))


_DECOMP_TYPE = T.StructType([T.StructField("bytes", T.BinaryType()), T.StructField("path", T.StringType())])


def _make_decompress_udf():
    """Build the decompression UDF; a closure so that executors need no copy of this package."""

    def one(b):
        import gzip
        import zlib

        if b is None or len(b) < 2:
            return None, None
        if b[:2] == b"\x1f\x8b":
            try:
                return gzip.decompress(b), "decompressed_gzip"
            except Exception:
                pass
        try:
            d = zlib.decompressobj()
            out = d.decompress(b)
            if d.eof and not d.unused_data:
                return out, "decompressed_zlib"
        except Exception:
            pass
        return None, None

    def run(data: pd.Series) -> pd.DataFrame:
        outs = [one(b) for b in data]
        return pd.DataFrame({"bytes": [o[0] for o in outs], "path": [o[1] for o in outs]})

    return F.pandas_udf(run, _DECOMP_TYPE)


_decompress_udf = _make_decompress_udf()


def looks_compressed(b: Column) -> Column:
    """The gzip mark, or a zlib header: method 8, and both bytes as one number divisible by 31."""
    head = F.conv(F.hex(F.substring(b, 1, 2)), 16, 10).cast("int")
    return (head == 0x1F8B) | ((F.shiftright(head, 8) % 16 == 8) & (head % 31 == 0))


def decompress(b: Column) -> Column:
    """gzip or zlib content of the bytes, struct(bytes, path); null when neither stream is complete."""
    gated = F.when(b.isNotNull() & looks_compressed(b), b)
    return F.when(gated.isNotNull(), _decompress_udf(gated))


def utf8_text(b: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def recover_transport_text(raw: Column, decompressed: Column, policy: Policy) -> Column:
    """Recovery for transport error types, after ``recover_text`` failed.

    ``decompressed`` is the array (aligned with ``base64_candidates``) of
    decompressed struct(bytes, path) values, computed once by the caller.
    """
    none = F.array().cast("array<string>")
    b64 = base64_candidates(raw)
    expanded = F.concat(
        F.coalesce(F.transform(b64, lambda x: F.struct(x["bytes"].alias("bytes"), x["path"].alias("path"))), F.array().cast("array<struct<bytes:binary,path:string>>")),
        F.coalesce(F.filter(F.transform(F.arrays_zip(b64.alias("b"), decompressed.alias("d")), lambda z: F.when(
            z["d"]["bytes"].isNotNull(), F.struct(z["d"]["bytes"].alias("bytes"), F.concat(z["b"]["path"], F.lit("_"), z["d"]["path"]).alias("path")))),
            lambda x: x.isNotNull()), F.array().cast("array<struct<bytes:binary,path:string>>")),
    )

    def texts(x):
        valid = F.is_valid_utf8(x["bytes"])
        u = utf8_text(x["bytes"])
        lat = F.decode(x["bytes"], "ISO-8859-1")
        first = F.struct(u.alias("text"), F.concat(x["path"], F.when(valid, F.lit("_decoded_utf8")).otherwise(F.lit("_decoded_utf8_with_replacement"))).alias("note"))
        second = F.struct(F.when(lat != u, lat).alias("text"), F.concat(x["path"], F.lit("_decoded_latin1_fallback")).alias("note"))
        return F.array(first, second)

    def with_sanitized(c):
        s = remove_controls(c["text"], keep_tab_lf_cr=True)
        return F.array(c, F.struct(F.when(s != c["text"], s).alias("text"), F.concat(c["note"], F.lit("_sanitized_control_chars")).alias("note")))

    raw_items = F.array(F.struct(raw.alias("text"), F.lit("raw_text").alias("note")))
    byte_items = F.flatten(F.transform(expanded, texts))
    cands = F.filter(F.flatten(F.transform(F.concat(raw_items, byte_items), with_sanitized)), lambda c: c["text"].isNotNull())

    def attempt(c):
        ok = object_ok(c["text"])
        rep = repair_broken_json(c["text"]) if policy.enable_repair else F.lit(None)
        note = F.concat(F.lit("transport_repair_"), c["note"])
        return F.when(ok, _result(c["text"], F.array(note), F.lit(None))).when(
            rep.isNotNull(), _result(rep["text"], F.array(note, F.concat(F.lit("deserialization_repair_"), rep["note"])), F.lit(None))
        ).otherwise(_result(F.lit(None).cast("string"), none, text_parse_error(c["text"])))

    tried = F.transform(cands, attempt)
    hit = F.try_element_at(F.filter(tried, lambda r: r["text"].isNotNull()), F.lit(1))
    last_error = F.try_element_at(tried, F.lit(-1))["parse_error"]
    return F.coalesce(hit, _result(F.lit(None).cast("string"), none, F.coalesce(last_error, F.lit("transport_repair_failed"))))


def with_recovered(df: DataFrame, policy: Policy, raw_col: str = "original_message", type_col: str = "error_type") -> DataFrame:
    """Add ``recovered`` = struct(text, notes, parse_error) and ``payload`` (ordered map) per row."""
    raw = F.col(raw_col)
    transport = norm_type(F.col(type_col)).isin(*P.TRANSPORT_TYPES)
    out = df.withColumn("_rec", recover_text(raw, policy))
    need = transport & F.col("_rec")["text"].isNull() & raw.isNotNull()
    out = out.withColumn("_b64", F.when(need, base64_candidates(raw)))
    # Python UDFs cannot run inside higher-order functions: decompress each of the (at most three) readings.
    out = out.withColumn("_dec", F.when(F.col("_b64").isNotNull(), F.array(
        *[decompress(F.try_element_at(F.col("_b64"), F.lit(i))["bytes"]) for i in (1, 2, 3)]
    )))
    out = out.withColumn(
        "recovered",
        F.when(need, recover_transport_text(raw, F.col("_dec"), policy)).otherwise(F.col("_rec")),
    ).drop("_rec", "_b64", "_dec")
    return out.withColumn("payload", F.when(F.col("recovered")["text"].isNotNull(), object_map(F.col("recovered")["text"])))


# ---- hints ---------------------------------------------------------------------------------

_BAD_VALUE_RES = (
    r"(?i)bad value\):\s*([^\n]+)\n?$",
    r"(?i)Invalid (?:INT64|FLOAT64|NUMERIC|BIGNUMERIC|BOOL|BOOLEAN|TIMESTAMP|DATE|DATETIME) value:\s*([^\n]+)\n?$",
)


def _bad_value(msg: Column) -> Column:
    out = F.lit(None).cast("string")
    for pat in reversed(_BAD_VALUE_RES):
        hit = F.regexp_extract(msg, pat.replace("$", r"\z"), 1)
        out = F.when(msg.rlike(pat.replace("$", r"\z")), hit).otherwise(out)
    return F.regexp_replace(strip_ws(out), r"""^['"]+|['"]+$""", "")


def with_hints(df: DataFrame) -> DataFrame:
    """Add the repair hints of error_details and the bad value quoted in error_message."""
    d = strict_json(F.col("error_details"))
    d = F.when(F.col("error_details").rlike(_JSON_WS_OBJECT), d)
    mf = F.try_variant_get(d, "$.missing_fields", "array<variant>")
    missing = F.transform(
        F.filter(mf, lambda x: (kind(x) == "string") & (strip_ws(x.cast("string")) != "")), lambda x: x.cast("string")
    )
    pc = F.try_variant_get(d, "$.partition_column", "variant")
    pk = kind(pc)
    pc_text = F.when(pk.isin("absent", "null"), F.lit(None)).when(pk == "boolean", F.when(pc.cast("boolean"), F.lit("True"))).otherwise(
        strip_ws(pc.cast("string"))
    )
    pc_text = F.when(pc_text == "", F.lit(None)).when((pk == "number") & (pc.try_cast("double") == 0), F.lit(None)).when(
        pk.isin("array", "object") & pc_text.isin("[]", "{}"), F.lit(None)
    ).otherwise(pc_text)
    at = F.try_variant_get(d, "$.attempted_table", "variant")
    at_text = F.when((kind(at) == "string") & (strip_ws(at.cast("string")) != ""), at.cast("string"))
    key = F.lit(None).cast("string")
    for name in reversed(("merge_key_value", "key_value", "primary_key_value", "id")):
        v = F.try_variant_get(d, f"$.{name}", "variant")
        usable = v.isNotNull() & ~F.is_variant_null(v) & ~((kind(v) == "string") & (v.cast("string") == ""))
        key = F.when(usable, v.cast("string")).otherwise(key)
    return (
        df.withColumn("missing_fields", F.coalesce(missing, F.array().cast("array<string>")))
        .withColumn("partition_column", pc_text)
        .withColumn("attempted_table", at_text)
        .withColumn("key_hint", key)
        .withColumn("bad_value", _bad_value(F.col("error_message")))
    )


def route_unparseable(df: DataFrame) -> DataFrame:
    """For rows whose recovery failed: transport types go manual, others are discarded with the parse error."""
    e = F.col("recovered")["parse_error"]
    transport = norm_type(F.col("error_type")).isin(*P.TRANSPORT_TYPES)
    return df.filter(F.col("recovered")["text"].isNull()).select(
        "dlq_id",
        transport.alias("manual"),
        F.lit("DISCARD").alias("decision"),
        F.when(transport, F.concat(F.lit("manual_intervention_unrecoverable_transport_error:"), F.coalesce(F.col("error_type"), F.lit("")), F.lit(":"), e)).otherwise(e).alias("reason"),
    )
