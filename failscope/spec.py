"""Names of the entity key and time columns of a telemetry panel."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    """Which columns identify an entity and its reading day.

    ``key`` identifies one time series (for disks: serial and model; the
    manufacturer is not part of the identity). ``time`` is a DATE column.
    """

    key: tuple[str, ...] = ("serial_number", "model")
    time: str = "dt"

    @property
    def key_cols(self) -> list[str]:
        return list(self.key)


DISK = PanelSpec()
