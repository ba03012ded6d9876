"""Write jobs: every output table lands, and table invariants hold afterwards."""

from __future__ import annotations

from pyspark.sql import functions as F

from acctwarden.functions.crypto import FixtureCodes
from acctwarden.plans import runs
from acctwarden.sources.tables import read_table


def test_register_job_writes_consistent_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "import")
    res = runs.write_register_job(spark, sf001, out, generator=FixtureCodes())
    outcomes = spark.read.parquet(f"{out}/outcomes")
    created = outcomes.filter("status = 201").count()
    users = spark.read.parquet(f"{out}/users")
    tokens = spark.read.parquet(f"{out}/tokens")
    assert users.count() == read_table(spark, sf001, "users").count() + created
    assert spark.read.parquet(f"{out}/outbox").count() == created
    assert spark.read.parquet(f"{out}/sessions").count() == 2 * created
    assert tokens.count() == tokens.select("token").distinct().count()
    assert spark.read.parquet(f"{out}/quarantine").count() == outcomes.filter("status = 400").count()
    assert res.outcomes is not None


def test_purge_reports_removed_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "purge")
    removed = runs.write_purged_tokens(spark, sf001, out)
    before = read_table(spark, sf001, "tokens")
    assert removed == before.filter(F.col("expires_at") < F.lit("2026-04-01 00:00:00").cast("timestamp")).count()


def test_reissue_job_appends_codes_and_mail(spark, sf001, tmp_path):
    out = str(tmp_path / "reissue")
    runs.write_reissue_job(spark, sf001, out, generator=FixtureCodes())
    codes = spark.read.parquet(f"{out}/codes")
    tokens = spark.read.parquet(f"{out}/tokens")
    assert tokens.count() == read_table(spark, sf001, "tokens").count() + codes.count()
    assert tokens.count() == tokens.select("token").distinct().count()
    assert spark.read.parquet(f"{out}/outbox").count() == codes.count()


def test_constraint_quarantine_and_documents(spark, sf001, tmp_path):
    out = str(tmp_path / "checks")
    runs.write_constraint_quarantine(spark, sf001, out)
    orphans = spark.read.parquet(f"{out}/token_violations").filter("rule = 'orphan_user'")
    assert orphans.count() > 0
    runs.write_user_documents(spark, sf001, out)
    assert spark.read.text(f"{out}/user_documents").count() == read_table(spark, sf001, "users").count()


def test_verification_outcome_counts_cover_every_request(spark, sf001):
    counts = runs.verification_outcome_counts(spark, sf001)
    total = sum(r["n"] for r in counts.collect())
    assert total == read_table(spark, sf001, "verifications").select("seq").distinct().count()
    labels = {r["outcome"] for r in counts.collect()}
    assert "ok" in labels and labels <= {"ok", "token_not_found", "token_mismatch", "already_verified",
                                         "validation_failed", "session_invalid", "header_missing",
                                         "header_malformed", "unverified"}


def test_session_token_lifetimes_show_key_ttls(spark, sf001):
    rows = runs.session_token_lifetimes(spark, sf001).collect()
    by_kind = {}
    for r in rows:
        by_kind.setdefault(r["kind"], {})[r["lifetime_s"]] = r["n"]
    assert max(by_kind["access"], key=by_kind["access"].get) == 3600
    assert max(by_kind["refresh"], key=by_kind["refresh"].get) == 604800
    total = sum(r["n"] for r in rows)
    assert 0 < total <= read_table(spark, sf001, "presented_tokens").select("seq").distinct().count()
