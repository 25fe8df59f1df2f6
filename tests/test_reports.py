from pyspark.sql import functions as F

from cdrlens.operators import reports as rep
from cdrlens.operators.records import typed_records, voice_calls
from conftest import BOUNDARY_ROWS, raw_frame


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_billing_by_hand(spark):
    records = typed_records(raw_frame(spark, BOUNDARY_ROWS))
    assert _rows(rep.billing_report(records)) == [
        ("+94700000001", 7290, 2, 121.5),
        ("+94700000002", 7200, 1, 120.0),
        (None, None, 0, None),
    ]


def test_network_by_hand(spark):
    records = typed_records(raw_frame(spark, BOUNDARY_ROWS))
    assert _rows(rep.network_health(records)) == [
        ("TOWER_001", 3, 3.0),
        ("TOWER_002", 1, 3.0),
        ("TOWER_003", 1, 2.0),
        (None, 1, 4.0),
    ]


def test_voice_filter_is_exact(spark):
    records = typed_records(raw_frame(spark, BOUNDARY_ROWS))
    assert voice_calls(records).count() == 5


def test_top_n_and_metrics(spark):
    records = typed_records(raw_frame(spark, BOUNDARY_ROWS))
    top = _rows(rep.top_callers(records, n=2))
    assert top == [(1, "+94700000001", 7290, 2, 121.5), (2, "+94700000002", 7200, 1, 120.0)]
    towers = _rows(rep.top_towers(records, n=1))
    assert towers == [(1, "TOWER_001", 3, 3.0)]
    (m,) = _rows(rep.run_metrics(records))
    assert m == (8, 3, 4, 7290 / 60 + 7200 / 60, 6 / 4)


def test_metrics_from_reports_agree(spark):
    records = typed_records(raw_frame(spark, BOUNDARY_ROWS))
    direct = rep.run_metrics(records).first()
    via = rep.metrics_from_reports(rep.record_count(records), rep.billing_report(records), rep.network_health(records)).first()
    assert tuple(direct) == tuple(via)
    billing, network = rep.split_reports(rep.combined_totals(records))
    assert [tuple(r) for r in billing.collect()] == [tuple(r) for r in rep.billing_report(records).collect()]
    assert [tuple(r) for r in network.collect()] == [tuple(r) for r in rep.network_health(records).collect()]
    assert rep.combined_record_count(rep.combined_totals(records)).first()[0] == 8


def test_tower_loads_sum_to_ids(spark, data_root):
    from cdrlens.plans import landed

    records = landed.read_cdr_deliveries(spark, f"{data_root}/sf0.001")
    loads = rep.network_health(records).agg(F.sum("traffic_load")).first()[0]
    assert loads == records.where(F.col("call_id").isNotNull()).count()


def test_empty_input_metrics(spark):
    records = typed_records(raw_frame(spark, []))
    (m,) = _rows(rep.run_metrics(records))
    assert m[:4] == (0, 0, 0, 0.0)
