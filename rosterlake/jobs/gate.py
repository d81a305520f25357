"""Data quality gate that runs the daily refresh only if its input passes validation."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from rosterlake.jobs.landing import source_files_from_tables
from rosterlake.jobs.refresh import run_daily_refresh
from rosterlake.quality.files import find_input_errors
from rosterlake.sinks.parquet import WriteResult, write_small_dataset
from rosterlake.storage.lake import REJECTED, DataLake
from rosterlake.warehouse.table import WarehouseTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GatedRefreshResult:
    """The persisted validation errors and whether the quality gate passed."""

    faults: WriteResult

    @property
    def passed(self) -> bool:
        """Whether the input has no validation errors."""
        return self.faults.n_rows == 0


def run_gated_refresh(
    manifest: DataFrame,
    employee_files: DataFrame,
    department_files: DataFrame,
    lake: DataLake,
    table: WarehouseTable,
    run_at: datetime,
) -> GatedRefreshResult:
    """Report all validation errors so they can be fixed in one pass, and refresh only if there are none."""
    errors = find_input_errors(manifest, employee_files, department_files)
    result = GatedRefreshResult(
        write_small_dataset(errors, lake.path(REJECTED, "input_faults"))
    )
    if result.passed:
        source_files = source_files_from_tables(employee_files, department_files)
        run_daily_refresh(source_files, lake, table, run_at, strict=True)
    else:
        log.warning(
            "refresh blocked by %d faults in %s",
            result.faults.n_rows,
            result.faults.uri,
        )
    return result
