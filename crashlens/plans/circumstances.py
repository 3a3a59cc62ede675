"""Under which circumstances crashes are severe: frequent combinations, and a learned risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.calendar import time_of_day
from crashlens.functions.parsing import time_hour, us_date
from crashlens.functions.severity import is_severe, severity
from crashlens.operators.cleaning import drop_null_keys
from crashlens.operators.reshape import distinct_slot_values
from crashlens.plans.severity import typed_counts
from crashlens.plans.sqltext import FACTORS, VEHICLES, sql_hour, sql_severity, sql_time_of_day, sql_us_date
from crashlens.schema import FACTOR_COLUMNS, FATALITY, PLACEHOLDER_BOROUGH, UNKNOWN_VEHICLE, UNSPECIFIED_FACTOR, VEHICLE_COLUMNS
from crashlens.workspace import cut_lineage, run_folder

#: A combination is reported from this share of all crashes on.
LEAST_PERCENT = 1
MOST_CONDITIONS = 3

#: Crashes before this day teach the model; it scores those from then on.
SCORED_FROM = date(2024, 1, 1)
#: Indicators of the model; rare labels may share one.
INDICATORS = 1 << 14
PENALTY = 1e-4
ROUNDS = 60


def _labels(prefix: str, columns: list[str], left_out: list[str]) -> list[Column]:
    """``prefix=value`` for each column, NULL where the value is missing or left out."""
    return [F.when(~F.col(c).isin(*left_out), F.concat(F.lit(f"{prefix}="), c)) for c in columns]


def conditions(band: Column) -> Column:
    """The circumstances of a crash as a sorted list of different texts, ``band`` being its time of day."""
    return F.array_sort(
        F.array_distinct(
            F.array_compact(
                F.array(
                    *_labels("borough", ["borough"], [PLACEHOLDER_BOROUGH]),
                    F.concat(F.lit("time="), band),
                    *_labels("factor", FACTOR_COLUMNS, ["", UNSPECIFIED_FACTOR]),
                    *_labels("vehicle", VEHICLE_COLUMNS, [UNKNOWN_VEHICLE]),
                )
            )
        )
    )


def _with_band(crashes: DataFrame) -> DataFrame:
    """``crashes`` with the time of day; the hour is worked out once and not for each band."""
    hour = F.when(us_date("crash_date").isNotNull(), time_hour("crash_time"))
    return crashes.withColumn("_hour", hour).withColumn("_band", time_of_day("_hour"))


def _sets(size: int) -> Column:
    """All sets of ``size`` of a row's conditions, each in text order."""
    sets = F.transform("conditions", lambda c: F.array(c))
    for _ in range(size - 1):
        longer = lambda s: F.transform(F.filter("conditions", lambda c: c > F.element_at(s, -1)), lambda c: F.concat(s, F.array(c)))
        sets = F.flatten(F.transform(sets, longer))
    return sets


def severe_patterns(crashes: DataFrame, least_percent: int = LEAST_PERCENT, most: int = MOST_CONDITIONS) -> DataFrame:
    """Sets of up to ``most`` conditions that many crashes meet together, and how
    often those crashes are severe, also relative to all crashes (``lift``).

    Sets grow by one condition at a time. A condition that is in no frequent set
    of one size is in none of the next, so it is taken out of the crashes first,
    and crashes that are equal in what is left are counted together. At most
    1,200 conditions reach one percent, as no crash has more than twelve, so the
    list of the frequent ones stays short.
    """
    rows = _with_band(typed_counts(drop_null_keys(crashes))).select(
        conditions(F.col("_band")).alias("conditions"), F.when(is_severe(severity()), 1).otherwise(0).alias("severe")
    )
    sums = [F.sum("crashes").alias("crashes"), F.sum("severe_crashes").alias("severe_crashes")]
    rows = rows.groupBy("conditions").agg(F.count(F.lit(1)).alias("crashes"), F.sum("severe").alias("severe_crashes"))
    rows = cut_lineage(rows)
    total, severe = rows.agg(*sums).first()
    found = None
    for size in range(1, most + 1):
        sets = rows.select(F.explode(_sets(size)).alias("conditions"), "crashes", "severe_crashes").groupBy("conditions").agg(*sums)
        frequent = cut_lineage(sets.where(F.col("crashes") * 100 >= least_percent * (total or 0)))
        found = frequent if found is None else found.unionByName(frequent)
        useful = [row.c for row in frequent.select(F.explode("conditions").alias("c")).distinct().collect()]
        kept = F.array_intersect("conditions", F.lit(useful).cast("array<string>"))
        rows = rows.withColumn("conditions", kept).where(F.size("conditions") > size)
        rows = cut_lineage(rows.groupBy("conditions").agg(*sums))
    share = F.col("severe_crashes").cast("double") / F.col("crashes")
    lift = share / F.lit(severe / total if severe else None).cast("double")
    return found.select("conditions", "crashes", "severe_crashes", share.alias("severe_share"), lift.alias("lift"))


def adjusted_factor_risk(crashes: DataFrame) -> DataFrame:
    """How much deadlier crashes with a factor are than those without it, crudely
    and among crashes alike in borough, time of day and vehicle types.

    ``adjusted_ratio`` weighs the groups of alike crashes by how much they can
    tell, so a factor is not blamed for the nights or motorcycles it comes with.
    Equal crashes are counted together first; only groups that cite a factor
    matter to it, which keeps the pairs of group and factor few.
    """
    alike = ["borough", "band", "vehicles"]
    rows = _with_band(typed_counts(crashes)).select(
        "borough", F.col("_band").alias("band"), F.array_sort(F.array_distinct(F.array_compact(F.array(*VEHICLE_COLUMNS)))).alias("vehicles"),
        F.array_sort(distinct_slot_values(FACTOR_COLUMNS, ["", UNSPECIFIED_FACTOR])).alias("factors"),
        (severity() == FATALITY).cast("int").alias("fatal"),
    )
    rows = cut_lineage(rows.groupBy(*alike, "factors").agg(F.count(F.lit(1)).alias("n"), F.sum("fatal").alias("fatal")))
    groups = rows.groupBy(*alike).agg(F.sum("n").alias("all_rows"), F.sum("fatal").alias("all_fatal"))
    cited = rows.select(*alike, "n", "fatal", F.explode("factors").alias("factor")).groupBy(*alike, "factor")
    cited = cited.agg(F.sum("n").alias("n"), F.sum("fatal").alias("fatal"))
    same = groups.withColumnsRenamed({c: f"{c}_0" for c in alike})
    pairs = cited.join(same, [F.col(c).eqNullSafe(F.col(f"{c}_0")) for c in alike])
    with_it = F.sum(F.col("fatal") * (F.col("all_rows") - F.col("n")) / F.col("all_rows"))
    without = F.sum((F.col("all_fatal") - F.col("fatal")) * F.col("n") / F.col("all_rows"))
    factors = pairs.groupBy("factor").agg(
        F.sum("n").alias("crashes"), F.sum("fatal").alias("fatal_crashes"), F.try_divide(with_it, without).alias("adjusted_ratio")
    )
    total, fatal = rows.agg(F.sum("n"), F.sum("fatal")).first()
    total, fatal = F.lit(total or 0), F.lit(fatal or 0)
    crude = F.try_divide(F.col("fatal_crashes") * (total - F.col("crashes")) / total, (fatal - F.col("fatal_crashes")) * F.col("crashes") / total)
    return factors.select("factor", "crashes", "fatal_crashes", crude.alias("crude_ratio"), "adjusted_ratio")


def _circumstances() -> Column:
    """What the model may know of a crash, as texts of the form ``name=value``."""
    return F.array_distinct(
        F.array_compact(
            F.array(
                F.concat(F.lit("weekday="), F.dayofweek("day").cast("string")),
                F.concat(F.lit("month="), F.month("day").cast("string")),
                F.concat(F.lit("hour="), F.coalesce(time_hour("crash_time").cast("string"), F.lit("none"))),
                F.concat(F.lit("borough="), F.coalesce("borough", F.lit("none"))),
                *_labels("factor", FACTOR_COLUMNS, [""]),
                *_labels("vehicle", VEHICLE_COLUMNS, [""]),
            )
        )
    )


def severe_risk(crashes: DataFrame, scored_from: date = SCORED_FROM) -> DataFrame:
    """The risk that each crash from ``scored_from`` on is severe, learned from all earlier ones.

    A logistic regression on weekday, month, hour, borough, factors and vehicles,
    fitted by Spark. Crashes that are equal in these are counted together before,
    so the fit grows with the different circumstances, not with the crashes. With
    no earlier crashes every risk is one half.
    """
    from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    dated = typed_counts(drop_null_keys(crashes)).withColumn("day", us_date("crash_date"))
    rows = dated.where(F.col("day").isNotNull()).select(
        "collision_id", F.col("day").alias("crash_date"), is_severe(severity()).alias("severe"), _circumstances().alias("known")
    )
    scored = rows.where(F.col("crash_date") >= F.lit(scored_from))
    learned = rows.where(F.col("crash_date") < F.lit(scored_from)).groupBy("known", F.col("severe").cast("double").alias("label"))
    learned = cut_lineage(learned.agg(F.count(F.lit(1)).cast("double").alias("weight")))
    if learned.isEmpty():
        return scored.select("collision_id", "crash_date", "severe", F.lit(0.5).alias("risk"))
    indicators = HashingTF(numFeatures=INDICATORS, binary=True, inputCol="known", outputCol="features")
    regression = LogisticRegression(weightCol="weight", regParam=PENALTY, maxIter=ROUNDS, standardization=False)
    # A fitted model holds on to its session, which tasks cannot take once it has observed a query; a stored one does not.
    stored = f"{run_folder(crashes.sparkSession, 'severe_risk')}/model"
    regression.fit(indicators.transform(learned)).save(stored)
    model = LogisticRegressionModel.load(stored)
    risk = vector_to_array("probability")[1]
    return model.transform(indicators.transform(scored)).select("collision_id", "crash_date", "severe", risk.alias("risk"))


_LISTS = ", ".join(
    [
        "CASE WHEN borough <> '0' THEN 'borough=' || borough END",
        f"'time=' || {sql_time_of_day(f'(CASE WHEN {sql_us_date('crash_date')} IS NOT NULL THEN {sql_hour('crash_time')} END)')}",
        *(f"CASE WHEN {f} NOT IN ('', 'Unspecified') THEN 'factor=' || {f} END" for f in FACTORS),
        *(f"CASE WHEN {v} <> 'UNKNOWN' THEN 'vehicle=' || {v} END" for v in VEHICLES),
    ]
)
_SEVERE = f"({sql_severity()} IN ('Fatality', 'Serious Injury'))"

SEVERE_CRASH_PATTERNS_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS i, {_SEVERE} AS s, [{_LISTS}] AS l FROM crash_reports WHERE collision_id IS NOT NULL
), c AS (SELECT DISTINCT i, s, x FROM (SELECT i, s, unnest(l) AS x FROM r) WHERE x IS NOT NULL
), sets AS (
  SELECT s, [x] AS conditions FROM c
  UNION ALL SELECT a.s, [a.x, b.x] FROM c a JOIN c b ON a.i = b.i AND a.x < b.x
  UNION ALL SELECT a.s, [a.x, b.x, d.x] FROM c a JOIN c b ON a.i = b.i AND a.x < b.x JOIN c d ON a.i = d.i AND b.x < d.x
)
SELECT conditions, count(*) AS crashes, count(*) FILTER (WHERE s) AS severe_crashes,
       CAST(count(*) FILTER (WHERE s) AS DOUBLE) / count(*) AS severe_share,
       CAST(count(*) FILTER (WHERE s) AS DOUBLE) / count(*) / (SELECT nullif(avg(CAST(s AS INTEGER)), 0) FROM r) AS lift
FROM sets GROUP BY conditions HAVING count(*) * 100 >= (SELECT count(*) FROM r)
"""

_BAND = sql_time_of_day(f"(CASE WHEN {sql_us_date('crash_date')} IS NOT NULL THEN {sql_hour('crash_time')} END)")

ADJUSTED_FACTOR_RISK_SQL = f"""
WITH r AS (
  SELECT {{'b': borough, 't': {_BAND}, 'v': list_sort(list_distinct([{', '.join(VEHICLES)}]))}} AS g,
         list_distinct(list_filter([{', '.join(FACTORS)}], lambda x: x NOT IN ('', 'Unspecified'))) AS fs,
         CAST({sql_severity()} = 'Fatality' AS INTEGER) AS d FROM crash_reports
), g AS (SELECT g, count(*) AS n, sum(d) AS k FROM r GROUP BY g),
f AS (SELECT f, g, count(*) AS a, sum(d) AS s FROM (SELECT unnest(fs) AS f, g, d FROM r) GROUP BY f, g),
t AS (SELECT count(*) AS n, sum(d) AS k FROM r)
SELECT f AS factor, CAST(sum(a) AS BIGINT) AS crashes, CAST(sum(s) AS BIGINT) AS fatal_crashes,
       (sum(s) * (any_value(t.n) - sum(a))) / nullif((any_value(t.k) - sum(s)) * sum(a), 0) AS crude_ratio,
       sum(s * (g.n - a) / g.n) / nullif(sum((g.k - s) * a / g.n), 0) AS adjusted_ratio
FROM f JOIN g USING (g), t GROUP BY f
"""
