"""Building blocks for the reference SQL kept beside each report.

Each report module carries a plain SQL statement that states what the report
returns, over tables registered as views under their own names. The tests run
those statements in DuckDB and compare them with the Spark plans. These helpers
spell out, in that SQL dialect, the same text rules the column functions apply:
integers reject fractions, dates must match their pattern exactly, times must be
``H:mm`` with a valid hour and minute.
"""

from __future__ import annotations

COUNTS = [
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
]
INJURED = [c for c in COUNTS if c.endswith("_injured")]
KILLED = [c for c in COUNTS if c.endswith("_killed")]
VULNERABLE = COUNTS[2:6]
FACTORS = [f"contributing_factor_vehicle_{i}" for i in range(1, 6)]
VEHICLES = [
    "vehicle_type_code1",
    "vehicle_type_code2",
    "vehicle_type_code_3",
    "vehicle_type_code_4",
    "vehicle_type_code_5",
]


def sql_int(x: str, kind: str = "INTEGER") -> str:
    """Whole number or NULL (a fraction such as '1.5' is NULL)."""
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({x}) AS {kind}) END)"
    )


def sql_bigint(x: str) -> str:
    return sql_int(x, "BIGINT")


def sql_double(x: str) -> str:
    return f"TRY_CAST({x} AS DOUBLE)"


def sql_us_date(x: str) -> str:
    """MM/dd/yyyy text as a date, NULL if invalid."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(TRY_STRPTIME({x}, '%m/%d/%Y') AS DATE) END)"
    )


def sql_iso_date(x: str) -> str:
    """The yyyy-MM-dd text before 'T' as a date, NULL if invalid."""
    part = f"split_part({x}, 'T', 1)"
    return (
        f"(CASE WHEN regexp_full_match({part}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(TRY_STRPTIME({part}, '%Y-%m-%d') AS DATE) END)"
    )


def sql_hour(t: str) -> str:
    """Hour of a valid H:mm / HH:mm time, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}:[0-9]{{2}}') "
        f"AND CAST(split_part({t}, ':', 1) AS INTEGER) <= 23 "
        f"AND CAST(split_part({t}, ':', 2) AS INTEGER) <= 59 "
        f"THEN CAST(split_part({t}, ':', 1) AS INTEGER) END)"
    )


def sql_minute(t: str) -> str:
    return f"(CASE WHEN {sql_hour(t)} IS NOT NULL THEN CAST(split_part({t}, ':', 2) AS INTEGER) END)"


def sql_timestamp(d: str, t: str) -> str:
    """Date expression plus time text as a zone-free timestamp."""
    return (
        f"(CASE WHEN ({d}) IS NOT NULL AND {sql_hour(t)} IS NOT NULL THEN "
        f"CAST({d} AS TIMESTAMP) + to_hours({sql_hour(t)}) + to_minutes({sql_minute(t)}) END)"
    )


def sql_dow(d: str) -> str:
    """Day of week, 1 Sunday .. 7 Saturday."""
    return f"(CAST(dayofweek({d}) AS INTEGER) + 1)"


def sql_any(conds: list[str]) -> str:
    return "(" + " OR ".join(conds) + ")"


def sql_all(conds: list[str]) -> str:
    return "(" + " AND ".join(conds) + ")"


def sql_severity(rule: str = "any_casualty", typed: bool = False) -> str:
    """Analysis label; with ``typed`` the counts are already integers."""
    c = (lambda x: x) if typed else sql_int
    pk, pi = c("number_of_persons_killed"), c("number_of_persons_injured")
    if rule == "persons":
        fatal, hurt = f"{pk} > 0", f"{pi} > 0 AND {pk} = 0"
    elif rule == "any_injury":
        fatal = f"{pk} > 0"
        hurt = f"{sql_any([f'{c(x)} > 0' for x in INJURED])} AND {pk} = 0"
    else:
        fatal = sql_any([f"{c(x)} > 0" for x in KILLED])
        hurt = f"{sql_any([f'{c(x)} > 0' for x in INJURED])} AND {sql_all([f'{c(x)} = 0' for x in KILLED])}"
    return (
        f"(CASE WHEN {fatal} THEN 'Fatality' WHEN {hurt} THEN 'Serious Injury' "
        f"ELSE 'Minor Damage' END)"
    )


def sql_total(cols: list[str], typed: bool = False) -> str:
    c = (lambda x: x) if typed else sql_int
    return "(" + " + ".join(c(x) for x in cols) + ")"


def sql_category(inj: str, fat: str) -> str:
    return (
        f"(CASE WHEN ({inj}) + ({fat}) = 0 THEN 'Minor' "
        f"WHEN ({inj}) + ({fat}) <= 2 THEN 'Moderate' ELSE 'Severe' END)"
    )


def sql_time_of_day(h: str) -> str:
    return (
        f"(CASE WHEN {h} BETWEEN 0 AND 5 THEN 'Late Night' WHEN {h} BETWEEN 6 AND 11 THEN 'Morning' "
        f"WHEN {h} BETWEEN 12 AND 16 THEN 'Afternoon' WHEN {h} BETWEEN 17 AND 20 THEN 'Evening' "
        f"ELSE 'Night' END)"
    )


def sql_speeding() -> str:
    return f"(CASE WHEN {sql_any([f'{x} = ' + chr(39) + 'Unsafe Speed' + chr(39) for x in FACTORS])} THEN 1 ELSE 0 END)"


def sql_slots(cols: list[str], name: str, keep: str = "collision_id") -> str:
    """Long form of slot columns as a UNION ALL, with the slot number."""
    parts = [
        f"SELECT {keep}, {i + 1} AS slot, {col} AS {name} FROM crash_reports"
        for i, col in enumerate(cols)
    ]
    return " UNION ALL ".join(parts)


def sql_norm_name(x: str) -> str:
    """Outer white space removed, inner runs one space, upper case; '' is NULL."""
    return f"NULLIF(upper(trim(regexp_replace({x}, '\\s+', ' ', 'g'))), '')"


def sql_curated(
    source: str, date_expr: str, location_expr: str, where: str = "TRUE", extra: str = ""
) -> str:
    """The 38 curated columns over ``source`` with the given date and location rules."""
    d = date_expr
    ts = sql_timestamp(d, "crash_time")
    inj = sql_total(INJURED)
    kil = sql_total(KILLED)
    counts = ", ".join(f"{sql_int(c)} AS {c}" for c in COUNTS)
    factors = ", ".join(FACTORS)
    vehicles = ", ".join(VEHICLES)
    return f"""
SELECT {sql_bigint('collision_id')} AS collision_id, {ts} AS crash_timestamp, {d} AS crash_date,
       crash_time, CAST(year({ts}) AS INTEGER) AS year, CAST(month({ts}) AS INTEGER) AS month,
       {sql_dow(ts)} AS day_of_week, coalesce({sql_dow(ts)} IN (1, 7), false) AS is_weekend,
       {sql_time_of_day(f'CAST(hour({ts}) AS INTEGER)')} AS time_of_day,
       borough, zip_code, {sql_double('latitude')} AS latitude, {sql_double('longitude')} AS longitude,
       {location_expr} AS location, on_street_name, cross_street_name, off_street_name,
       {inj} AS total_injuries, {kil} AS total_fatalities, {sql_category(inj, kil)} AS severity_category,
       {counts}, {factors}, {vehicles}{', ' + extra if extra else ''}
FROM {source} WHERE collision_id IS NOT NULL AND ({where})
"""
