"""Learned baselines: checked against a brute-force computation and planted anomalies."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from countersign.operators import anomalies as N
from countersign.plans import anomaly_plans as P
from countersign.schema import LOG_SCHEMA


def _brute_scores(log_pdf: pd.DataFrame) -> pd.DataFrame:
    df = log_pdf.copy()
    for c in ("cluster_id", "topic", "client_type"):
        df[c] = df[c].fillna("")
    df["window_start"] = df["ts"].dt.floor("h")
    df["produced"] = np.where(df["client_type"] == "PRODUCER", df["msg_count"], 0)
    df["consumed"] = np.where(df["client_type"] == "CONSUMER", df["msg_count"], 0)
    hourly = df.groupby(["cluster_id", "topic", "window_start"])[["produced", "consumed"]].sum().reset_index()
    out = []
    for (c, t), g in hourly.groupby(["cluster_id", "topic"]):
        hours = pd.date_range(g["window_start"].min(), g["window_start"].max(), freq="h")
        g = g.set_index("window_start").reindex(hours, fill_value=0)
        g["cluster_id"], g["topic"] = c, t
        for side in ("produced", "consumed"):
            x = g[side].to_numpy()
            med = np.sort(x)[(len(x) - 1) // 2]
            dev = np.abs(x - med)
            mad = np.sort(dev)[(len(dev) - 1) // 2]
            g[f"{side}_score"] = np.abs(x - med) / max(1.4826 * mad, 1.0)
        out.append(g.reset_index(names="window_start"))
    return pd.concat(out)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_scores_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = P.traffic_anomaly_scores(spark, folder).toPandas()
    log = pd.read_parquet(f"{folder}/monitoring_log.parquet")
    log["ts"] = log["ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    want = _brute_scores(log)
    key = ["cluster_id", "topic", "window_start"]
    got["window_start"] = pd.to_datetime(got["window_start"])
    merged = want.merge(got, on=key, suffixes=("_w", "_g"))
    assert len(merged) == len(want) == len(got)
    assert np.allclose(merged["produced_score_w"], merged["produced_score_g"])
    assert np.allclose(merged["consumed_score_w"], merged["consumed_score_g"])


def test_planted_spike_is_flagged(spark):
    # Made-up reports: a steady producer with one hour ten times its usual volume.
    start = dt.datetime(2026, 3, 1)
    rows = []
    for h in range(48):
        n = 1000 if h == 30 else 100 + (h % 3)
        rows.append((h, start + dt.timedelta(hours=h), start + dt.timedelta(hours=h), "c", "c", "PRODUCER",
                     "t", 0, "", "p", "s", n, 0))
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    flagged = N.traffic_anomaly_scores(log).where("anomalous").select("window_start").collect()
    assert [r[0] for r in flagged] == [start + dt.timedelta(hours=30)]


def test_suggestions_find_replica_and_split(spark, medium):
    out = P.monitor_suggestions(spark, medium).cache()
    assert out.where("suggested AND kind = 'replica'").count() >= 1
    assert out.where("kind = 'split'").count() >= 1
    # Correlations agree with a direct computation for one pair.
    row = out.where("kind = 'replica'").orderBy(F.desc("hours")).first()
    series = N.hourly_client_series(spark.read.parquet(f"{medium}/monitoring_log.parquet")).toPandas()
    a = series[(series.cluster_id == row.source_cluster_id) & (series.client_type == row.source_client_type)
               & (series.topic == row.source_topic)].set_index("window_start")["records"]
    b = series[(series.cluster_id == row.sink_cluster_id) & (series.client_type == row.sink_client_type)
               & (series.topic == row.sink_topic)].set_index("window_start")["records"]
    idx = a.index.union(b.index)
    r = np.corrcoef(a.reindex(idx, fill_value=0), b.reindex(idx, fill_value=0))[0, 1]
    assert abs(r - row.correlation) < 1e-9


def test_suggestions_need_no_related_names(spark):
    # Made-up reports: a topic copied to another cluster and split in two, all under unrelated names, among other producers.
    rng = np.random.default_rng(3)
    start, rows = dt.datetime(2026, 3, 1), []
    for h in range(72):
        n = int(rng.integers(100, 900))
        clients = [("a", "PRODUCER", "orders", n), ("b", "PRODUCER", "warehouse", n - n // 50), ("a", "CONSUMER", "orders", n),
                   ("a", "PRODUCER", "first", n // 2 + 3), ("a", "PRODUCER", "second", n - n // 2 - 3), ("b", "PRODUCER", "steady", 500)]
        clients += [("b", "PRODUCER", f"other{i}", int(rng.integers(100, 900))) for i in range(20)]
        at = start + dt.timedelta(hours=h)
        rows += [(len(rows) + i, at, at, c, c, kind, topic, 0, "", "p", "s", count, 0) for i, (c, kind, topic, count) in enumerate(clients)]
    found = N.monitor_suggestions(spark.createDataFrame(rows, LOG_SCHEMA)).where("suggested").collect()
    assert sorted((r.kind, r.source_topic, r.sink_topic) for r in found) == [
        ("consumption", "orders", "orders"), ("replica", "orders", "warehouse"), ("replica", "warehouse", "orders"),
        ("split", "orders", "first"), ("split", "orders", "second")]
