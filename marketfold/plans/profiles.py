"""Investor questionnaire scoring, safety gates and the profile dimension.

Scoring is a per-row projection with native expressions; it runs wherever the
answers are, with no shuffle. Rows with missing or unknown answers are set
aside by ``quarantined_answers`` instead of being scored.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.constants import (
    CAPACITY_POINTS,
    GATE_HORIZON,
    GATE_LIQUIDITY,
    GATE_NO_FUND,
    REACTION_POINTS,
    TIER_NAMES,
)
from marketfold.plans.publish import publish, reject_list
from marketfold.sources.raw import read_table

ANSWER_COLUMNS = (
    "persona_id",
    "label",
    "age",
    "horizon_years",
    "risk_reaction",
    "income_stability",
    "has_emergency_fund",
    "liquidity_event_1_5yr",
    "primary_goal",
)


def _lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, key)


def tier_name(tier: Column) -> Column:
    """Name of a tier key (1 conservative .. 5 aggressive)."""
    return _lookup(TIER_NAMES, tier)


def answers_complete(df: DataFrame) -> Column:
    """True when every scored answer is present and spelled exactly as expected."""
    return (
        F.col("horizon_years").isNotNull()
        & F.col("has_emergency_fund").isNotNull()
        & F.col("liquidity_event_1_5yr").isNotNull()
        & F.col("risk_reaction").isin(*REACTION_POINTS)
        & F.col("income_stability").isin(*CAPACITY_POINTS)
    )


def quarantined_answers(answers: DataFrame) -> DataFrame:
    """Questionnaires that cannot be scored, with the reason."""
    reason = F.concat_ws(
        "; ",
        F.when(F.col("horizon_years").isNull(), F.lit("missing horizon_years")),
        F.when(~F.coalesce(F.col("risk_reaction").isin(*REACTION_POINTS), F.lit(False)), F.lit("unknown risk_reaction")),
        F.when(
            ~F.coalesce(F.col("income_stability").isin(*CAPACITY_POINTS), F.lit(False)),
            F.lit("unknown income_stability"),
        ),
        F.when(F.col("has_emergency_fund").isNull(), F.lit("missing has_emergency_fund")),
        F.when(F.col("liquidity_event_1_5yr").isNull(), F.lit("missing liquidity_event_1_5yr")),
    )
    return answers.where(~F.coalesce(answers_complete(answers), F.lit(False))).withColumn("reason", reason)


def score_answers(answers: DataFrame) -> DataFrame:
    """Points per answer, total points and the scored tier of every complete questionnaire."""
    h = F.col("horizon_years")
    horizon_pts = F.when(h < 3, 0).when(h <= 7, 1).when(h <= 15, 2).otherwise(3)
    reaction_pts = _lookup(REACTION_POINTS, F.col("risk_reaction"))
    capacity_pts = _lookup(CAPACITY_POINTS, F.col("income_stability"))
    scored = answers.where(answers_complete(answers)).select(
        "*",
        horizon_pts.cast("int").alias("horizon_pts"),
        reaction_pts.cast("int").alias("reaction_pts"),
        capacity_pts.cast("int").alias("capacity_pts"),
    )
    pts = F.col("horizon_pts") + F.col("reaction_pts") + F.col("capacity_pts")
    scored = scored.withColumn("score_pts", pts.cast("int"))
    s = F.col("score_pts")
    tier = F.when(s <= 1, 1).when(s <= 3, 2).when(s == 4, 3).when(s <= 6, 4).otherwise(5)
    return scored.withColumn("scored_tier", tier.cast("int"))


def apply_gates(scored: DataFrame) -> DataFrame:
    """Cap the scored tier by the safety gates and list every gate that applies."""
    short = F.col("horizon_years") < 3
    no_fund = ~F.col("has_emergency_fund")
    liquidity = F.col("liquidity_event_1_5yr")
    final = F.least(
        F.col("scored_tier"),
        F.when(short, 1).otherwise(5),
        F.when(no_fund, 2).otherwise(5),
        F.when(liquidity, 3).otherwise(5),
    )
    notes = F.concat_ws(
        "; ",
        F.when(short, F.lit(GATE_HORIZON)),
        F.when(no_fund, F.lit(GATE_NO_FUND)),
        F.when(liquidity, F.lit(GATE_LIQUIDITY)),
    )
    return scored.withColumn("final_tier", final.cast("int")).withColumn(
        "gates_applied", F.when(notes == "", F.lit("none")).otherwise(notes)
    )


def user_profiles(answers: DataFrame) -> DataFrame:
    """Profile dimension: answers, points, scored and final tiers with names, gate notes."""
    gated = apply_gates(score_answers(answers))
    return gated.select(
        *ANSWER_COLUMNS,
        "score_pts",
        "scored_tier",
        tier_name(F.col("scored_tier")).alias("scored_tier_name"),
        "final_tier",
        tier_name(F.col("final_tier")).alias("final_tier_name"),
        "gates_applied",
    )


# --------------------------------------------------------------------------
# jobs over raw tables


def load_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return user_profiles(read_table(spark, root, "investor_answers"))


def quarantine(answers: DataFrame) -> None:
    """Renew the list of questionnaires that cannot be scored, with the reason."""
    unscored = quarantined_answers(answers).select("persona_id", "reason")
    reject_list(unscored, "investor_answers", [], ["persona_id", "reason"])


def build_score_questionnaire(spark: SparkSession, root: str) -> DataFrame:
    """Points and scored tier of every complete questionnaire; the others are quarantined."""
    answers = read_table(spark, root, "investor_answers")
    quarantine(answers)
    return score_answers(answers).select(
        "persona_id", "horizon_pts", "reaction_pts", "capacity_pts", "score_pts", "scored_tier"
    )


def build_safety_gates(spark: SparkSession, root: str) -> DataFrame:
    """Final tier after safety gates, with the gates that applied."""
    return apply_gates(score_answers(read_table(spark, root, "investor_answers"))).select(
        "persona_id", "scored_tier", "final_tier", "gates_applied"
    )


def build_dim_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Investor profile dimension of every scored questionnaire, published.

    Questionnaires that cannot be scored go to a quarantine list instead.
    """
    answers = read_table(spark, root, "investor_answers")
    quarantine(answers)
    return publish(user_profiles(answers), "dim_user_profile")


# --------------------------------------------------------------------------
# the same results as DuckDB SQL (used as checks)

SCORED_CTE = """scored0 AS (
  SELECT *,
    CAST(CASE WHEN horizon_years < 3 THEN 0 WHEN horizon_years <= 7 THEN 1 WHEN horizon_years <= 15 THEN 2 ELSE 3 END AS INTEGER) AS horizon_pts,
    CAST(CASE risk_reaction WHEN 'sell' THEN 0 WHEN 'hold' THEN 1 WHEN 'buy_more' THEN 2 END AS INTEGER) AS reaction_pts,
    CAST(CASE income_stability WHEN 'unstable' THEN 0 WHEN 'stable' THEN 1 WHEN 'very_secure' THEN 2 END AS INTEGER) AS capacity_pts
  FROM investor_answers
  WHERE horizon_years IS NOT NULL AND has_emergency_fund IS NOT NULL AND liquidity_event_1_5yr IS NOT NULL
    AND risk_reaction IN ('sell', 'hold', 'buy_more') AND income_stability IN ('unstable', 'stable', 'very_secure')),
scored1 AS (SELECT *, CAST(horizon_pts + reaction_pts + capacity_pts AS INTEGER) AS score_pts FROM scored0),
scored AS (
  SELECT *, CAST(CASE WHEN score_pts <= 1 THEN 1 WHEN score_pts <= 3 THEN 2 WHEN score_pts = 4 THEN 3
    WHEN score_pts <= 6 THEN 4 ELSE 5 END AS INTEGER) AS scored_tier FROM scored1),
gated0 AS (
  SELECT *, CAST(least(scored_tier, CASE WHEN horizon_years < 3 THEN 1 ELSE 5 END,
      CASE WHEN NOT has_emergency_fund THEN 2 ELSE 5 END, CASE WHEN liquidity_event_1_5yr THEN 3 ELSE 5 END) AS INTEGER) AS final_tier,
    concat_ws('; ', CASE WHEN horizon_years < 3 THEN 'horizon<3yr->cap Conservative' END,
      CASE WHEN NOT has_emergency_fund THEN 'no e-fund->cap Mod-Conservative' END,
      CASE WHEN liquidity_event_1_5yr THEN 'liquidity event->cap Moderate' END) AS notes
  FROM scored),
gated AS (SELECT *, CASE WHEN notes = '' THEN 'none' ELSE notes END AS gates_applied FROM gated0),
tier_names AS (SELECT * FROM (VALUES (1, 'conservative'), (2, 'moderate_conservative'), (3, 'moderate'),
  (4, 'moderate_aggressive'), (5, 'aggressive')) t(k, n)),
dim_user_profile AS (
  SELECT g.persona_id, g.label, g.age, g.horizon_years, g.risk_reaction, g.income_stability, g.has_emergency_fund,
    g.liquidity_event_1_5yr, g.primary_goal, g.score_pts, g.scored_tier, s.n AS scored_tier_name, g.final_tier,
    f.n AS final_tier_name, g.gates_applied
  FROM gated g LEFT JOIN tier_names s ON g.scored_tier = s.k LEFT JOIN tier_names f ON g.final_tier = f.k)"""

SCORE_QUESTIONNAIRE_SQL = f"""WITH {SCORED_CTE}
SELECT persona_id, horizon_pts, reaction_pts, capacity_pts, score_pts, scored_tier FROM scored"""
SAFETY_GATES_SQL = f"""WITH {SCORED_CTE}
SELECT persona_id, scored_tier, final_tier, gates_applied FROM gated"""
DIM_USER_PROFILE_SQL = f"WITH {SCORED_CTE} SELECT * FROM dim_user_profile"
