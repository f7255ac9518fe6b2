"""The sensor model catalog: per-model kind, daily function, cadence and valid range.

The catalog is a small fixed table (one row per sensor model), so its rows
become literal lookup expressions instead of a join against the readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Model:
    model: str
    kind: str
    daily_fn: str | None
    cadence_min: int | None
    lo: float | None
    hi: float | None


@dataclass(frozen=True)
class Catalog:
    models: dict[str, Model]

    def topics_with_daily_fn(self) -> list[str]:
        return sorted(m.model for m in self.models.values() if m.daily_fn in ("avg", "sum"))

    def topics_with_cadence(self, minutes) -> list[str]:
        return sorted(m.model for m in self.models.values() if m.cadence_min in minutes)

    def lookup(self, key: Column, attr: str, typ: str) -> Column:
        """Catalog attribute ``attr`` of the model named by ``key``; null for unknown models."""
        kv = []
        for name, m in sorted(self.models.items()):
            kv += [F.lit(name), F.lit(getattr(m, attr)).cast(typ)]
        if not kv:
            return F.lit(None).cast(typ)
        return F.try_element_at(F.create_map(*kv), key)


def load_catalog(sensor_models: DataFrame) -> Catalog:
    models = {}
    for r in sensor_models.collect():
        models[r["model"]] = Model(
            r["model"],
            r["kind"],
            r["daily_fn"],
            None if r["cadence_min"] is None else int(r["cadence_min"]),
            None if r["lo"] is None else float(r["lo"]),
            None if r["hi"] is None else float(r["hi"]),
        )
    return Catalog(models)
