"""Payroll, headcount and feed reports."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.queries import sql_parts as sql
from rosterlake.reports.movement import (
    distinct_ids_by_day,
    headcount_rollforward,
    count_monthly_hires,
    count_transfers,
)
from rosterlake.reports.payroll import (
    location_rollup,
    find_salary_outliers,
    payroll_vs_budget,
    salary_quantiles,
    top_earners,
)
from rosterlake.sources.tables import SourceTables


def department_payroll_vs_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each department's payroll with its budget."""
    tables = SourceTables(spark, folder)
    return payroll_vs_budget(tables.employees, tables.departments)


PAYROLL_VS_BUDGET_SQL = f"""
SELECT dept_name, dept_id, location, budget, count(department) AS headcount,
    coalesce(sum(salary), 0)::BIGINT AS payroll, budget - payroll AS budget_left,
    CASE WHEN budget > 0 THEN payroll / budget END AS budget_used
FROM {sql.CURRENT_DEPARTMENTS} LEFT JOIN {sql.DEDUPLICATED_EMPLOYEES} ON department = dept_name
GROUP BY 1, 2, 3, 4"""


def location_payroll_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up headcount and payroll by department, by location and overall."""
    tables = SourceTables(spark, folder)
    return location_rollup(tables.employees, tables.departments)


LOCATION_ROLLUP_SQL = f"""
SELECT CASE grouping(location, department) WHEN 0 THEN 'department' WHEN 1 THEN 'location'
        ELSE 'total' END AS level,
    location, department, count(*) AS headcount, coalesce(sum(salary), 0)::BIGINT AS payroll,
    sum(salary)::DOUBLE / count(salary) AS avg_salary
FROM {sql.DEDUPLICATED_EMPLOYEES} LEFT JOIN {sql.CURRENT_DEPARTMENTS} ON department = dept_name
GROUP BY ROLLUP (location, department)"""


def top_earners_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three highest-paid employees in each department, including ties."""
    return top_earners(SourceTables(spark, folder).employees)


TOP_EARNERS_SQL = f"""
SELECT emp_id, department, coalesce(name, 'Unknown') AS name, salary,
    rank() OVER (PARTITION BY department ORDER BY salary DESC)::INT AS salary_rank
FROM {sql.DEDUPLICATED_EMPLOYEES} WHERE salary IS NOT NULL QUALIFY salary_rank <= 3"""


def hires_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count hires per department and month, with a running total and a count of missing or invalid dates."""
    return count_monthly_hires(SourceTables(spark, folder).employees)


MONTHLY_HIRES_SQL = f"""
WITH months AS (
    SELECT department,
        CASE WHEN regexp_full_match(joining_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND TRY_CAST(joining_date AS DATE) >= DATE '0001-01-01'
            THEN joining_date[:7] END AS join_month,
        count(*) AS n_hires
    FROM {sql.DEDUPLICATED_EMPLOYEES} GROUP BY 1, 2
)
SELECT *, CASE WHEN join_month IS NOT NULL THEN
    sum(n_hires) OVER (PARTITION BY department ORDER BY join_month NULLS LAST)::BIGINT
    END AS hires_to_date
FROM months"""


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find salary outliers within each department, such as salaries entered as monthly amounts."""
    return find_salary_outliers(SourceTables(spark, folder).employees)


OUTLYING_SALARIES_SQL = f"""
WITH paid AS (SELECT emp_id, department, salary FROM {sql.DEDUPLICATED_EMPLOYEES} WHERE salary IS NOT NULL),
    quartiles AS (
        SELECT department, list(salary ORDER BY salary)[(count(*) + 3) // 4] AS q1,
            list(salary ORDER BY salary)[(3 * count(*) + 3) // 4] AS q3
        FROM paid GROUP BY department HAVING count(*) >= 10)
SELECT emp_id, department, salary, q1, q3, CASE WHEN salary < q1 THEN 'low' ELSE 'high' END AS side
FROM paid JOIN quartiles USING (department)
WHERE 2 * greatest(q1 - salary::HUGEINT, salary::HUGEINT - q3) > 3 * (q3::HUGEINT - q1)"""


def department_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Count transfers between departments by comparing each employee's consecutive records."""
    return count_transfers(SourceTables(spark, folder).employees)


TRANSFERS_SQL = f"""
SELECT from_department, to_department, count(*) AS n_moves, count(DISTINCT emp_id) AS n_employees
FROM (
    SELECT emp_id, {sql.DEPARTMENT_KEY} AS to_department,
        lag({sql.DEPARTMENT_KEY}) OVER (PARTITION BY emp_id ORDER BY exported_at, row_seq)
            AS from_department
    FROM employees WHERE emp_id <> 0 AND exported_at IS NOT NULL AND department <> '')
WHERE from_department <> to_department GROUP BY 1, 2"""


def approx_distinct_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct employee counts by load date."""
    return distinct_ids_by_day(SourceTables(spark, folder).employees)


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lower, median and upper salary quantiles for each department."""
    return salary_quantiles(SourceTables(spark, folder).employees)


def daily_headcount_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Return headcount and payroll per department and load date, with hire and transfer counts."""
    return headcount_rollforward(SourceTables(spark, folder).employees)


HEADCOUNT_ROLLFORWARD_SQL = f"""
WITH records AS (
    SELECT * REPLACE ({sql.DEPARTMENT_KEY} AS department), landed_at::DATE AS landed_on
    FROM employees WHERE emp_id IS NOT NULL
), days AS (
    SELECT landed_on AS load_date, row_number() OVER (ORDER BY landed_on) AS day_no FROM records GROUP BY landed_on
), staff AS (
    SELECT day_no, emp_id, department, salary FROM days JOIN records ON landed_on <= load_date
    QUALIFY row_number() OVER (PARTITION BY day_no, emp_id ORDER BY exported_at DESC NULLS LAST, row_seq DESC) = 1
), steps AS (
    SELECT s.*, p.emp_id IS NULL AS is_new, p.department AS previous,
        p.emp_id IS NOT NULL AND p.department IS DISTINCT FROM s.department AS moved
    FROM staff s LEFT JOIN staff p ON p.emp_id = s.emp_id AND p.day_no = s.day_no - 1
)
SELECT load_date, department, count(*) FILTER (present) AS headcount, coalesce(sum(salary), 0)::BIGINT AS payroll,
    count(*) FILTER (is_new) AS n_new, count(*) FILTER (present AND moved) AS n_moved_in,
    count(*) FILTER (NOT present) AS n_moved_out
FROM (
    SELECT day_no, department, true AS present, salary, is_new, moved FROM steps
    UNION ALL SELECT day_no, previous, false, NULL, false, true FROM steps WHERE moved
) JOIN days USING (day_no)
GROUP BY load_date, department"""
