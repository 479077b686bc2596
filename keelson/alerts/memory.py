"""The alert rules as a per-ship state machine, for streaming queries that use Spark's state store."""

from typing import NamedTuple

from keelson.alerts.readings import AlertPolicy
from keelson.functions.calendar import DAY_MICROS

_READING_SCHEMA = "struct<time: long, arrival: long, reading_id: long, level: int>"
STATE_SCHEMA = f"last {_READING_SCHEMA}, recent array<{_READING_SCHEMA}>"


class Reading(NamedTuple):
    """A reading with times in microseconds since day zero. It is stale unless it sorts after the last one processed."""

    time: int
    arrival: int
    reading_id: int
    level: int


class ShipAlertState:
    """A ship's `last` reading and the `recent` alerts that can still suppress another, bounded by the daily cap."""

    def __init__(
        self, policy: AlertPolicy, last: tuple | None = None, recent: list[tuple] = ()
    ):
        self._policy = policy
        self._span = max(policy.resend_micros, DAY_MICROS)
        self.last = last and Reading(*last)
        self.recent = [Reading(*alert) for alert in recent]

    def take(self, reading: Reading, previous_level: int | None = None) -> bool:
        """Process the next reading and return whether it is sent. Pass `previous_level` if earlier ones were skipped."""
        if self.last and reading <= self.last:
            return False
        if previous_level is None:
            previous_level = self.last.level if self.last else 0
        self.last = reading
        self.recent = [
            alert for alert in self.recent if reading.time - alert.time < self._span
        ]
        if (
            not reading.level
            or reading.level < previous_level
            or self._is_capped(reading)
        ):
            return False
        if reading.level == previous_level and self._is_repeat(reading):
            return False
        self.recent.append(reading)
        return True

    def lapses_at(self) -> int:
        """Return the event time at which the alert history expires. From then on, only the ship's level matters."""
        return self.last.time + self._span

    def as_row(self) -> tuple:
        """Serialize the state as a row matching `STATE_SCHEMA`."""
        return tuple(self.last), [tuple(alert) for alert in self.recent]

    def _is_repeat(self, reading: Reading) -> bool:
        resend_window = self._policy.resend_micros
        return any(
            alert.level == reading.level and reading.time - alert.time < resend_window
            for alert in self.recent
        )

    def _is_capped(self, reading: Reading) -> bool:
        date = reading.time // DAY_MICROS
        return (
            sum(alert.time // DAY_MICROS == date for alert in self.recent)
            >= self._policy.daily_cap
        )
