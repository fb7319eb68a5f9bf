"""Versioned storage and atomic publishing of the price and ratio panels.

Each panel directory has two slots. A release overwrites the inactive slots and is then published by
creating a single empty marker file. At any time, including after an interruption at any step, readers load
either the complete old pair or the complete new one.
"""

import json
import uuid
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from panelfolio.operators.calendar import Calendar
from panelfolio.operators.cleaning import Panels
from panelfolio.session import run_concurrently
from panelfolio.sources.buckets import read_bucketed_table, write_buckets
from panelfolio.sources.storage import Folder, observe_write

SLOTS = 2
MARKER = "_release_"
LAYOUT = "_layout.json"


class PanelStore:
    """Stores releases of a price panel and a ratio panel, numbered from 1. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, price_path: str, ratio_path: str):
        self._spark = spark
        self._paths = price_path, ratio_path
        self._markers = Folder(spark, price_path)

    def current(self) -> int:
        """Return the latest published release number, or 0 if nothing has been published."""
        return max(
            (
                int(name.removeprefix(MARKER))
                for name in self._markers.names(f"{MARKER}*")
            ),
            default=0,
        )

    def load(self) -> Panels:
        """Load the published panels. They stay readable until staging begins for the release after next.

        After that, reads fail. They never return rows from a different release.
        """
        while number := self.current():
            try:
                panels = self.read(number)
            except Exception:
                if self.current() == number:
                    raise
            if self.current() == number:
                return panels
        raise ValueError(
            f"No panels have been published at {self._paths[0]}; clean first"
        )

    def stage(self, prices: DataFrame, ratios: DataFrame, n_buckets: int) -> "Draft":
        """Write the next release without publishing it. Inputs must already be in ``n_buckets`` buckets."""
        number = self.current() + 1
        build_id = uuid.uuid4().hex

        def write_slot(panel: DataFrame, slot: Folder) -> None:
            write_fn = partial(write_buckets, path=slot.location, n_buckets=n_buckets)
            _, (dates,) = observe_write(write_fn, panel, collect_set("date"))
            layout = {
                "build": build_id,
                "n_buckets": n_buckets,
                "dates": sorted(map(date.isoformat, dates)),
            }
            slot.write_text(
                LAYOUT, json.dumps(layout | {"schema": panel.schema.jsonValue()})
            )

        price_slot, ratio_slot = self._slots(number)
        run_concurrently(
            self._spark,
            partial(write_slot, ratios, ratio_slot),
            partial(write_slot, prices, price_slot),
        )
        return Draft(self, number)

    def read(self, number: int) -> Panels:
        """Read a release's slots. Schemas and dates come from the layout files, so no Spark job runs."""

        def read_slot(slot: Folder) -> tuple[str, DataFrame, Calendar]:
            layout = json.loads(slot.read_text(LAYOUT))
            schema = StructType.fromJson(layout["schema"])
            panel = read_bucketed_table(
                self._spark, slot.location, schema, layout["n_buckets"]
            )
            return (
                layout["build"],
                panel,
                Calendar(map(date.fromisoformat, layout["dates"])),
            )

        results = run_concurrently(
            self._spark, *(partial(read_slot, slot) for slot in self._slots(number))
        )
        build_ids, tables, calendars = zip(*results, strict=True)
        if build_ids[0] != build_ids[1]:
            raise ValueError(
                f"{' and '.join(self._paths)} are not one finished build; clean again"
            )
        return Panels(*tables, *calendars, share_buckets=True)

    def publish(self, number: int) -> None:
        """Switch readers to a staged release."""
        self._markers.mark(f"{MARKER}{number}")

    def _slots(self, number: int) -> list[Folder]:
        return [
            Folder(self._spark, f"{path}/slot_{number % SLOTS}") for path in self._paths
        ]


@dataclass(frozen=True)
class Draft:
    """A fully staged release that can be inspected. If left unpublished, the next one overwrites it."""

    store: PanelStore
    number: int

    def panels(self) -> Panels:
        """Read the staged panels from storage."""
        return self.store.read(self.number)

    def publish(self) -> None:
        """Make this the current release."""
        self.store.publish(self.number)
