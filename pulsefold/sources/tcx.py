"""Parse TCX ride documents into one flat, typed row per trackpoint.

Spark's XML source keeps namespace prefixes in field names, does not number rows, and returns
partial results for truncated files. Documents are therefore parsed in Python on the executors, and
Spark casts the values.
"""

from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame

from pulsefold.functions.dates import parse_timestamp
from pulsefold.functions.numbers import parse_number
from pulsefold.sources.documents import parse_files, parse_xml

# The element path of each column's value, relative to a Trackpoint element.
_TIME_PATH = ("Time",)
_MEASURE_PATHS = {
    "distance_meters": ("DistanceMeters",),
    "heart_rate": ("HeartRateBpm", "Value"),
    "cadence": ("Cadence",),
    "speed": ("Extensions", "TPX", "Speed"),
    "watts": ("Extensions", "TPX", "Watts"),
}

MEASURES = tuple(_MEASURE_PATHS)

_TEXT_SCHEMA = ", ".join(
    ["point_seq bigint", "point_time string", *[f"{name} string" for name in MEASURES]]
)


def read_trackpoints(files: DataFrame, document: str = "xml_text") -> DataFrame:
    """Explode each document into trackpoints: `point_seq`, `point_time` and the five measures.

    Elements are matched by local name, at any depth. Missing or unparseable values are null. A null
    or malformed document yields one row with `problem` set and null trackpoint columns.
    """
    raw_points = parse_files(files, document, _parse_trackpoints, _TEXT_SCHEMA)
    typed_measures = {name: parse_number(name) for name in MEASURES}
    return raw_points.withColumns(
        {"point_time": parse_timestamp("point_time"), **typed_measures}
    )


def _parse_trackpoints(document: str | bytes) -> list[tuple]:
    points = list(parse_xml(document).iter("Trackpoint"))
    paths = (_TIME_PATH, *_MEASURE_PATHS.values())
    columns = [[_find_text(point, path) for point in points] for path in paths]
    return list(zip(range(1, len(points) + 1), *columns))


def _find_text(element: Element, path: tuple[str, ...]) -> str | None:
    if len(path) == 1:
        text = element.findtext(path[0])
        return text and text.strip(" \t\r\n")
    for child in element.findall(path[0]):
        if (text := _find_text(child, path[1:])) is not None:
            return text
    return None
