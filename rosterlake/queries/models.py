"""Imputation, classification and anomaly detection using models fitted to the input data."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.jobs.screening import screen_and_land_files
from rosterlake.models.budget import estimate_budgets
from rosterlake.models.columns import predict_column_labels
from rosterlake.models.salary import estimate_salaries
from rosterlake.queries import sql_parts as sql
from rosterlake.queries.sandbox import create_lake
from rosterlake.sources.csv_files import parse_dropped_csv_files
from rosterlake.sources.tables import SourceTables


def impute_missing_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every employee's salary, as an alternative to the transform's default of 0."""
    tables = SourceTables(spark, folder)
    return estimate_salaries(tables.employees, tables.departments).rows


def estimate_missing_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each department's budget from its payroll and return it with the actual budget."""
    tables = SourceTables(spark, folder)
    return estimate_budgets(tables.employees, tables.departments)


ESTIMATED_BUDGETS_SQL = f"""
WITH payrolls AS (
    SELECT dept_name, sum(salary)::BIGINT AS payroll, budget
    FROM {sql.CURRENT_DEPARTMENTS} JOIN {sql.DEDUPLICATED_EMPLOYEES} ON department = dept_name
    WHERE salary > 0 GROUP BY dept_name, budget
), line AS (
    SELECT regr_intercept(ln(budget), ln(payroll)) AS a, regr_slope(ln(budget), ln(payroll)) AS b,
        count(DISTINCT payroll) AS n
    FROM payrolls WHERE budget > 0
)
SELECT payrolls.*, CASE WHEN n > 1 THEN exp(a + b * ln(payroll)) END AS estimated_budget
FROM payrolls, line"""


def classify_csv_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a label for each column of each CSV file using only its values."""
    records = parse_dropped_csv_files(SourceTables(spark, folder).employee_files)
    return predict_column_labels(records).rows.drop("file_path")


def detect_unusual_files(spark: SparkSession, folder: str) -> DataFrame:
    """Score each CSV file against its source's baseline and land non-anomalous files in the raw zone."""
    return screen_and_land_files(
        SourceTables(spark, folder).employee_files, create_lake(spark)
    ).read()
