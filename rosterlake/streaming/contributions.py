"""Track each employee's payroll contribution in Spark's state store so that it can be retracted."""

from collections import namedtuple
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from rosterlake.functions.text import normalize_key
from rosterlake.functions.times import ntz_to_timestamp
from rosterlake.plans.feeds import FEED_ORDER
from rosterlake.schemas import LONG, TEXT, build_schema

CONTRIBUTION_SCHEMA = build_schema(
    emp_id=LONG, exported=LONG, row_seq=LONG, department=TEXT, salary=LONG
)
PAYROLL_DELTA_SCHEMA = build_schema(department=TEXT, salary=LONG, sign=LONG)
# IDs that differ only in this many low bits share a state store entry, which amortizes per-call overhead.
ID_BUCKET_BITS = 8

_NULL_TIMESTAMP_SENTINEL = -(2**63)
_Contribution = namedtuple("_Contribution", CONTRIBUTION_SCHEMA.names)


def compute_payroll_deltas(feed_df: DataFrame) -> DataFrame:
    """For each employee changed by a micro-batch, emit the new contribution and retract any previous one."""
    updates_df = feed_df.dropna(subset="emp_id").select(
        "emp_id",
        F.coalesce(
            F.unix_micros(ntz_to_timestamp(F.col("exported_at"))),
            F.lit(_NULL_TIMESTAMP_SENTINEL),
        ).alias("exported"),
        FEED_ORDER,
        normalize_key("department").alias("department"),
        F.zeroifnull("salary").alias("salary"),
    )
    # Deduplicate before the shuffle so that a hot key does not overload a single task.
    deduplicated_df = updates_df.mapInPandas(
        lambda frames: map(_get_latest_records, frames), CONTRIBUTION_SCHEMA
    )
    state_schema = build_schema(
        **{field.name: ArrayType(field.dataType) for field in CONTRIBUTION_SCHEMA}
    )
    buckets = deduplicated_df.withColumn(
        "entry", F.shiftright("emp_id", ID_BUCKET_BITS)
    ).groupBy("entry")
    return buckets.applyInPandasWithState(
        _update_contribution_state,
        PAYROLL_DELTA_SCHEMA,
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _get_latest_records(records: pd.DataFrame) -> pd.DataFrame:
    return records.sort_values(["exported", FEED_ORDER], kind="stable").drop_duplicates(
        "emp_id", keep="last"
    )


def _update_contribution_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    contributions = (
        {record.emp_id: record for record in map(_Contribution, *state.get)}
        if state.exists
        else {}
    )
    deltas = []
    for updates_pdf in frames:
        for update in map(
            _Contribution,
            *(updates_pdf[name].tolist() for name in CONTRIBUTION_SCHEMA.names),
        ):
            if previous := contributions.get(update.emp_id):
                if (update.exported, update.row_seq) <= (
                    previous.exported,
                    previous.row_seq,
                ):
                    continue
                deltas.append((previous.department, previous.salary, -1))
            contributions[update.emp_id] = update
            deltas.append((update.department, update.salary, 1))
    if deltas:
        state.update(tuple(map(list, zip(*contributions.values()))))
        yield pd.DataFrame(deltas, columns=PAYROLL_DELTA_SCHEMA.names)
