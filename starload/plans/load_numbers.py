"""Cache the maximum load number of each source table slice, so that appends avoid a full table scan.

The cache is a small file in the control layer, with a new version written on every change. If a failure leaves the
latest file incomplete, the numbers are recomputed from the source table.
"""

import json

from pyspark.sql import functions as F

from starload.filesystem import list_name_suffixes, read_text, write_text
from starload.sources.tables import INHERITED_COLUMN
from starload.sources.warehouse import Warehouse

_RECORD_PREFIX = "record-"


def next_load_no(warehouse: Warehouse, replacing: str = "") -> int:
    """Return the source table's maximum load number plus one, ignoring the slice ``replacing``, or 1 if there is none.

    Only uncached slices are scanned, and only once. Empty slices do not consume a load number.
    """
    source, load_numbers = warehouse.source, _read_load_numbers(warehouse)
    slice_names = {
        *source.slices(),
        *([INHERITED_COLUMN] if source.inherits() else []),
    } - {replacing}
    if uncached_slices := slice_names - load_numbers.keys():
        load_numbers |= {
            name: source.read_slice(name).agg(F.max("load_no")).first()[0] or 0
            for name in uncached_slices
        }
        _write_load_numbers(warehouse, load_numbers)
    slices_desc = sorted(slice_names, key=load_numbers.get, reverse=True)
    return (
        next(
            (
                load_numbers[name]
                for name in slices_desc
                if not source.read_slice(name).isEmpty()
            ),
            0,
        )
        + 1
    )


def record_load_no(warehouse: Warehouse, name: str, load_no: int | None) -> None:
    """Cache a slice's load number before the slice is written. Pass ``None`` to invalidate the entry."""
    _write_load_numbers(warehouse, _read_load_numbers(warehouse) | {name: load_no})


def _folder(warehouse: Warehouse) -> str:
    return f"{warehouse.layer('control').path}/load_numbers"


def _get_record_path(warehouse: Warehouse, ahead: int) -> str:
    """Return the path of the cache file ``ahead`` versions after the latest; 0 gives the latest."""
    latest_version = max(
        map(
            int, list_name_suffixes(warehouse.spark, _folder(warehouse), _RECORD_PREFIX)
        ),
        default=0,
    )
    return f"{_folder(warehouse)}/{_RECORD_PREFIX}{latest_version + ahead}"


def _read_load_numbers(warehouse: Warehouse) -> dict[str, int]:
    try:
        return json.loads(
            read_text(warehouse.spark, _get_record_path(warehouse, ahead=0)) or "{}"
        )
    except json.JSONDecodeError:
        return {}


def _write_load_numbers(
    warehouse: Warehouse, load_numbers: dict[str, int | None]
) -> None:
    entries = {
        name: load_no for name, load_no in load_numbers.items() if load_no is not None
    }
    write_text(
        warehouse.spark, _get_record_path(warehouse, ahead=1), json.dumps(entries)
    )
