"""Versioned Parquet tables updated through atomic, sequentially numbered commits (steps).

Each step is written to a new directory and becomes visible only after Spark commits it. Readers
therefore never see a partial write, and writing a step is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialhouse.operators.ranking import keep_first_per_key
from trialhouse.sources import files
from trialhouse.sources.tables import enforce_schema

_STEP_PREFIX = "step"
_COMPACTED_PREFIX = "compacted"


class VersionedTable(ABC):
    """Base class for tables stored as ``<path>/step-<n>``, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._next: int | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of its latest commit. The result is empty if there are no commits."""

    def write(self, step: int, df: DataFrame) -> None:
        """Commit the next step. Steps that are already committed are skipped."""
        expected_step = self.next_step()
        if step > expected_step:
            raise ValueError(
                f"{self.path} lacks the steps from {expected_step} to {step - 1}"
            )
        if step == expected_step:
            self._commit(_STEP_PREFIX, step, df)

    def written_by(self, step: int) -> DataFrame:
        """Return the rows written by a single committed step."""
        return self._scan(_STEP_PREFIX, [step])

    def next_step(self) -> int:
        """Return the first uncommitted step. Only the first call lists the whole directory."""
        if self._next is None:
            step_dirs = files.list_names(self.spark, self.path, f"{_STEP_PREFIX}-*")
            self._next = (
                int(step_dirs[-1].removeprefix(f"{_STEP_PREFIX}-")) if step_dirs else 0
            )
        self._next = next(
            n for n in count(self._next) if not self._is_committed(_STEP_PREFIX, n)
        )
        return self._next

    def _folder(self, prefix: str, step: int) -> str:
        return f"{self.path}/{prefix}-{step:010d}"

    def _is_committed(self, prefix: str, step: int) -> bool:
        return files.is_committed(self.spark, self._folder(prefix, step))

    def _commit(self, prefix: str, step: int, df: DataFrame) -> None:
        writer = enforce_schema(df, self.schema).write.options(
            **files.COMMIT_MARKER_OPTIONS
        )
        writer.parquet(self._folder(prefix, step), mode="overwrite")

    def _scan(self, prefix: str, steps: Iterable[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[self._folder(prefix, n) for n in steps]
        )


class AppendTable(VersionedTable):
    """An append-only table in which each step adds rows.

    Every ``compact_after`` steps are compacted into one directory, after which they may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        compact_after: int = 100,
    ):
        super().__init__(spark, path, schema)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        compacted, recent = self._folded_and_recent_steps()
        return self._scan(_COMPACTED_PREFIX, compacted).union(
            self._scan(_STEP_PREFIX, recent)
        )

    def write(self, step: int, df: DataFrame) -> None:
        super().write(step, df)
        to_compact = self._folded_and_recent_steps()[1][: self.compact_after]
        if len(to_compact) == self.compact_after:
            self._commit(
                _COMPACTED_PREFIX, to_compact[-1], self._scan(_STEP_PREFIX, to_compact)
            )

    def _folded_and_recent_steps(self) -> tuple[range, range]:
        """Return the last step of each compacted range, and the steps not yet compacted."""
        steps = range(self.next_step())
        compacted = steps[self.compact_after - 1 :: self.compact_after]
        while compacted and not self._is_committed(_COMPACTED_PREFIX, compacted[-1]):
            compacted = compacted[:-1]
        return compacted, steps[len(compacted) * self.compact_after :]


class SnapshotTable(VersionedTable):
    """A small table in which each step is a full snapshot. Earlier steps may be expired."""

    def read(self) -> DataFrame:
        return self._scan(_STEP_PREFIX, range(self.next_step())[-1:])


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key, in which each step upserts rows.

    A step writes only its own rows, which must have unique keys; key matching is null-safe.
    Reads merge the recent steps into a base snapshot. Every ``compact_after`` steps they are
    compacted into a new base, after which lower-numbered directories are unused and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 20,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        base, recent_steps = self._base_and_recent_steps()
        if not recent_steps:
            return base
        updates = self._scan(_STEP_PREFIX, recent_steps)
        # Anti-join on the updated keys only, to avoid shuffling the base when there are few.
        keys = updates.select(*self.keys)
        unchanged = base.join(
            keys, [base[k].eqNullSafe(keys[k]) for k in self.keys], "left_anti"
        )
        if len(recent_steps) > 1:
            # Step numbers are zero-padded, so directory names sort in commit order.
            with_step = updates.selectExpr(
                "*", "split_part(_metadata.file_path, '/', -2) AS _step"
            )
            updates = keep_first_per_key(with_step, self.keys, [F.desc("_step")]).drop(
                "_step"
            )
        return unchanged.unionByName(updates)

    def write(self, step: int, df: DataFrame) -> None:
        super().write(step, df)
        _, recent_steps = self._base_and_recent_steps()
        if len(recent_steps) >= self.compact_after:
            self._commit(_COMPACTED_PREFIX, recent_steps[-1], self.read())

    def _base_and_recent_steps(self) -> tuple[DataFrame, range]:
        steps = range(self.next_step())
        for step in reversed(steps[1:]):
            if self._is_committed(_COMPACTED_PREFIX, step):
                return self._scan(_COMPACTED_PREFIX, [step]), steps[step + 1 :]
        return self._scan(_STEP_PREFIX, steps[:1]), steps[1:]
