"""The learned fare model on held-out rides: it must find the fares the tariff audit finds."""

from pyspark.sql import functions as F

from ridepulse.operators.audits import fare_audit
from ridepulse.operators.model import fit_fare_model, score_fares
from ridepulse.sources.tables import read_table


def test_held_out_fares_are_scored_like_the_audit(spark, sf001):
    rides = read_table(spark, sf001, "rides")
    # a stable split by request id: the same ride always falls on the same side
    side = F.pmod(F.xxhash64("request_id"), F.lit(5))
    train, held_out = rides.where(side != 0), rides.where(side == 0)
    scored = score_fares(fit_fare_model(train), held_out)
    audit = fare_audit(held_out, read_table(spark, sf001, "rate_card"), read_table(spark, sf001, "hour_rules"))
    # fares off by more than a few euros from their own tariff are the ones to catch
    gross = {r.request_id for r in audit.where(F.abs("difference") > 5).collect()}
    flagged = {r.request_id for r in scored.where("is_anomaly").collect()}
    assert len(gross) >= 5
    recall = len(gross & flagged) / len(gross)
    precision = len(gross & flagged) / max(len(flagged), 1)
    assert recall >= 0.8, (recall, precision)
    assert precision >= 0.8, (recall, precision)
    # ordinary fares are predicted closely
    typical = scored.where(~F.col("request_id").isin(list(gross))).agg(
        F.percentile_approx(F.abs("residual"), 0.5).alias("m")).first().m
    assert typical < 1.0


def test_every_ride_gets_a_row_and_the_same_score_alone(spark, sf001):
    rides = read_table(spark, sf001, "rides")
    model = fit_fare_model(rides)
    scored = score_fares(model, rides)
    assert scored.count() == rides.count()
    assert scored.where("score is null").count() == scored.where("expected_fare is null").count() > 0
    worst = scored.orderBy(F.desc("score")).first()
    alone = score_fares(model, rides.where(F.col("request_id") == worst.request_id)).first()
    assert alone.is_anomaly and abs(alone.score - worst.score) < 1e-6
