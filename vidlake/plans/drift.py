"""Landed JSON whose fields are not those that were declared.

Responses are read into their declared columns, and kept whole in a ``VARIANT`` column beside them.  So a field that the
platform adds, or sends with another type, isn't lost: it is reported, and can be read from what was kept once it is declared.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructType

from vidlake.sources.schemas import LANDING_KINDS


def land_json(lines: DataFrame, schema: StructType, line: str = "line") -> DataFrame:
    """The rows with ``response``, the JSON text's declared fields, and ``raw``, all of it; both null if it isn't valid JSON.

    Values of another type are converted where that loses nothing, such as a number to text, and null elsewhere.
    """
    raw = F.try_parse_json(line)
    return lines.withColumns({"response": F.when(raw.isNotNull(), F.from_json(line, schema)), "raw": raw})


def _differences(found: DataType, declared: DataType | None, path: str) -> Iterator[tuple[str, str, str | None]]:
    if isinstance(found, NullType):
        return
    if isinstance(found, StructType) and isinstance(declared, StructType):
        known = {f.name: f.dataType for f in declared}
        for field in found:
            yield from _differences(field.dataType, known.get(field.name), f"{path}.{field.name}".lstrip("."))
    elif isinstance(found, ArrayType) and isinstance(declared, ArrayType):
        yield from _differences(found.elementType, declared.elementType, f"{path}[]")
    elif found != declared:
        yield path, found.simpleString(), declared and declared.simpleString()


def field_drift(landed: DataFrame, schema: StructType, raw: str = "raw") -> DataFrame:
    """(path, found, declared) for each field of ``raw`` that isn't in ``schema``, or has another type there.

    One aggregation finds the common shape of all values; ``found`` is ``variant`` where they disagree among themselves.
    """
    shape = landed.agg(F.schema_of_variant_agg(raw)).first()[0].replace("OBJECT<", "STRUCT<")
    rows = [*_differences(DataType.fromDDL(shape), schema, "")]
    return landed.sparkSession.createDataFrame(rows, "path string, found string, declared string")


def landing_field_drift(lines: dict[str, DataFrame]) -> DataFrame:
    """Drift in each kind of landed responses, given as JSON lines by kind."""
    found = None
    for kind, own in lines.items():
        schema = LANDING_KINDS[kind][1]["response"].dataType
        part = field_drift(land_json(own, schema), schema).select(F.lit(kind).alias("response_kind"), "*")
        found = part if found is None else found.unionByName(part)
    return found
