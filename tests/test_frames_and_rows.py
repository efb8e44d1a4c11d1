"""Classification accounting, key decoding, conformance and decoding checks."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framevault.functions import avro_codec
from framevault.plans import decoding, producing
from framevault.sources.tables import table
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (producing.conformance_check_payments, producing.CONFORMANCE_CHECK_PAYMENTS_SQL),
    (producing.conformance_check_profiles, producing.CONFORMANCE_CHECK_PROFILES_SQL),
], ids=["payments", "profiles"])
def test_conformance_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), duck(tables), sql)


def _brute_force_classes(odd):
    """(row, schema id, class) for every message, recomputed row by row."""
    registry = {r["schema_id"]: r["schema"] for r in pq.read_table(os.path.join(odd, "schema_versions.parquet")).to_pylist()}
    out = []
    for row in pq.read_table(os.path.join(odd, "messages.parquet")).to_pylist():
        v = row["value"]
        if v is None:
            cls, sid = "tombstone", None
        elif len(v) == 0 or v[0] != 0:
            cls, sid = "bad_magic", None
        elif len(v) < 5:
            cls, sid = "short_header", None
        else:
            sid = int.from_bytes(v[1:5], "big", signed=True)
            if sid not in registry:
                cls = "unknown_schema"
            elif avro_codec.parse_schema(registry[sid])["type"] != "record":
                cls = "not_a_record"
            else:
                try:
                    avro_codec.compile_reader(avro_codec.parse_schema(registry[sid]))(v, 5)
                    cls = None
                except avro_codec.AvroError:
                    cls = "bad_body"
        out.append((row, sid, cls))
    return out


def test_decoded_users_have_no_bad_enum_and_fill_missing_email(spark, odd):
    users = decoding.decode_users_typed(spark, odd)
    assert users.filter(~F.col("type").isin("ADMIN", "REGULAR")).count() == 0
    assert users.filter((F.col("schema_id") == 2) & F.col("email").isNotNull()).count() == 0
    assert users.select("schema_id").distinct().count() == 2


def test_quotes_keep_special_floats(spark, odd):
    import math

    rows = decoding.decode_quotes_typed(spark, odd).select("bid", "ask").collect()
    values = [v for r in rows for v in r]
    assert any(math.isnan(v) for v in values)
    assert any(v == 0.0 and math.copysign(1, v) < 0 for v in values)
    assert any(math.isinf(v) for v in values)


def test_json_export_round_trips_to_frames(spark, odd):
    import json
    from decimal import Decimal

    docs = [json.loads(r["json"]) for r in producing.json_export_payments(spark, odd).collect()]
    assert all(list(d)[:3] == ["payment_id", "account_key", "amount"] and "note" in d for d in docs)
    got = Counter((d["payment_id"], d["note"], d["beneficiary"]["iban"], Decimal(str(d["amount"])).quantize(Decimal("0.01")))
                  for d in docs)
    conforming = producing.conformance_check_payments(spark, odd).filter("conforms").select("payment_id").distinct()
    rows = table(spark, odd, "payments").join(conforming, "payment_id", "left_semi")
    good, _ = producing.split_conforming(table(spark, odd, "payments"), producing._source(spark, odd, "payments", 5)[1])
    want = Counter((r["payment_id"], r["note"], r["beneficiary"]["iban"], r["amount"]) for r in good.collect())
    assert got == want and rows.count() >= len(docs) > 0


def test_records_in_arrays_and_maps_are_checked(spark):
    """Made-up order lines: a record in an array, and arrays of records in a map."""
    from framevault.operators.encode import violations

    line = ('{"type":"record","name":"Line","fields":[{"name":"sku","type":"string"},{"name":"unit","type":{"type":"enum",'
            '"name":"Unit","symbols":["KG","PC"]}},{"name":"note","type":["null","string"]}]}')
    schema = ('{"type":"record","name":"Order","fields":[{"name":"lines","type":{"type":"array","items":' + line + '}},'
              '{"name":"extra","type":{"type":"map","values":{"type":"array","items":["null","Line"]}}}]}')
    good = ("a", "KG", None)
    rows = [([good, good], {"x": [good, None]}, []), ([], {}, []), ([good, (None, "PC", "n")], {}, ["lines"]), ([("a", "kg", None)], {}, ["lines"]),
            ([None], {"x": [("a", None, None)]}, ["extra", "lines"]), ([good], {"x": None}, ["extra"]), (None, {"x": [("a", "PC", "")]}, ["lines"])]
    kind = "struct<sku string, unit string, note string>"
    df = spark.createDataFrame(rows, f"lines array<{kind}>, extra map<string, array<{kind}>>, want array<string>")
    assert df.select(violations(df, schema).alias("got"), "want").filter("got != want").collect() == []
