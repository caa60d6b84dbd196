"""DuckDB reference queries for `dates`, computed by enumerating each year's holidays."""

from landfall.plans.summary_sql import ALL_USERS

HOLIDAY_CALENDAR = f"""
WITH days AS (
    SELECT unnest(generate_series(first_day - 1, last_day + 1, INTERVAL 1 DAY))::DATE AS d, *
    FROM (
        SELECT least(min(date_account_created), min(date_first_booking)) AS first_day,
               greatest(max(date_account_created), max(date_first_booking)) AS last_day
        FROM ({ALL_USERS})
    )
),
holidays AS (
    SELECT d + CASE dayname(d) WHEN 'Saturday' THEN -1 WHEN 'Sunday' THEN 1 ELSE 0 END FROM days
    WHERE strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
       OR strftime(d, '%m-%d') = '06-19' AND year(d) >= 2021
    UNION ALL
    SELECT d FROM (SELECT d, (day(d) + 6) // 7 || strftime(d, ' %a %b') AS nth FROM days)
    WHERE nth IN ('3 Mon Feb', '1 Mon Sep', '2 Mon Oct', '4 Thu Nov')
       OR nth = '3 Mon Jan' AND year(d) >= 1986
       OR nth LIKE '% Mon May' AND month(d + 7) = 6
)
SELECT d AS calendar_date, (isodow(d) - 1)::INT AS weekday, (d IN (FROM holidays))::INT AS holiday,
       (isodow(d) <= 5 AND d NOT IN (FROM holidays))::INT AS business_day
FROM days WHERE d BETWEEN first_day AND last_day
"""

CALENDAR_FEATURES = f"""
WITH calendar AS (
    SELECT *, year(calendar_date)::INT AS y, month(calendar_date)::INT AS m
    FROM ({HOLIDAY_CALENDAR})
)
SELECT split, id, a.y AS year_account_created, a.m AS month_account_created,
       a.weekday AS weekday_account_created,
       coalesce(a.business_day, 0) AS business_day_account_created,
       coalesce(a.holiday, 0) AS holiday_account_created,
       coalesce(b.y, min(b.y) OVER () - 1) AS year_first_booking,
       coalesce(b.m, min(b.m) OVER () - 1) AS month_first_booking,
       coalesce(b.weekday + 1, 0) AS weekday_first_booking,
       coalesce(b.business_day, 0) AS business_day_first_booking,
       coalesce(b.holiday, 0) AS holiday_first_booking
FROM ({ALL_USERS})
LEFT JOIN calendar a ON a.calendar_date = date_account_created
LEFT JOIN calendar b ON b.calendar_date = date_first_booking
"""
