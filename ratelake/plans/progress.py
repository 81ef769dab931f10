"""Checkpointing of completed job steps, so an interrupted run can resume."""

from collections.abc import Callable, Iterable
from datetime import date

from ratelake.plans.lake import Lake
from ratelake.sources import files


class RunCheckpoint:
    """Tracks the completed steps of a run and the days each step wrote.

    A run is identified by its job and date range. An interrupted run resumes from its checkpoint;
    after a completed run, the same job and dates start over so corrections can be reloaded.
    Steps must be idempotent, since a run can fail between finishing a step and checkpointing it.
    """

    def __init__(self, lake: Lake, job: str, start: date | None, end: date | None):
        self._spark = lake.spark
        self._path = lake.path(
            "progress", f"{job}_{start or 'first'}_{end or 'last'}.json"
        )
        state = files.read_metadata(self._spark, self._path)
        self._steps: dict[str, list[str]] = (
            {} if state.get("complete", True) else state["steps"]
        )

    def step(self, name: str, step_fn: Callable[[], Iterable[date]]) -> list[date]:
        """Run `step_fn` unless the step is already checkpointed, and return the days it wrote."""
        if name not in self._steps:
            self.add(name, step_fn())
        return self.days(name)

    def days(self, name: str) -> list[date]:
        return [date.fromisoformat(day) for day in self._steps.get(name, [])]

    def add(self, name: str, days: Iterable[date]) -> None:
        self._steps.setdefault(name, []).extend(day.isoformat() for day in days)
        self._save(complete=False)

    def complete(self) -> None:
        self._save(complete=True)

    def _save(self, complete: bool) -> None:
        files.write_note(
            self._spark, self._path, {"complete": complete, "steps": self._steps}
        )
