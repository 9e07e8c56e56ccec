"""Read GeoJSON pages and feature lines as tables, and write tables as GeoJSON."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from tidemark.functions.geometry import GEOM_TYPE
from tidemark.functions.text import identifier, literal
from tidemark.functions.values import (
    is_finite,
    is_json_kind,
    cast_json_value,
    json_type,
    parse_json_object,
)
from tidemark.operators.columns import unique_column_name
from tidemark.operators.rollup import aggregate
from tidemark.runtime import collect_bounded, evaluate_once, materialize
from tidemark.sources import gzip_parts, landing
from tidemark.sources.filesystem import FileSystem
from tidemark.sources.landing import Paths
from tidemark.sources.large_geojson import split_collections

MAX_PROPERTIES = 5_000
# Gzip is not splittable, so Spark reads each file in one task. Limit the features per file to keep reads parallel.
FEATURES_PER_GZIP_FILE = 100_000

# Coordinate nesting depth per geometry type. A geom always has four levels, so shallower types are wrapped in arrays.
COORDINATE_DEPTHS = {
    "MultiPolygon": 4,
    "Polygon": 3,
    "MultiLineString": 3,
    "LineString": 2,
    "MultiPoint": 2,
    "Point": 1,
}
AREA_TYPES = ("MultiPolygon", "Polygon")

# The lower 33 bits of monotonically_increasing_id hold the row number within a partition.
_ROWS_PER_TASK = 2**33
_COLLECTION_START = '{"type":"FeatureCollection","features":[\n'
_COLLECTION_END = "]}\n"
# Features are highly repetitive, so a fast compression level achieves most of the size reduction.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}
_WRITE_OPTIONS = """map('ignoreNullFields', 'false', 'timestampNTZFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""


def read_pages(spark: SparkSession, paths: Paths) -> DataFrame:
    """Parse landed files of any size, compressed or not, with :func:`parse_pages` and checkpoint the result.

    Large or compressed files are split into multiple rows. ``text`` is retained only for small, malformed files.
    """
    parsed = parse_pages(landing.read_files(spark, paths).drop("received_at"))
    pages = materialize(
        parsed.selectExpr("* EXCEPT (text)", "IF(features IS NULL, text, NULL) AS text")
    )
    is_large = "text IS NULL AND features IS NULL"
    for group in landing.iter_file_groups(
        pages.where(is_large).select("file_id", "path")
    ):
        chunks, corrupt_files = landing.read_skipping_corrupt_files(
            group, partial(split_collections, parse=parse_pages)
        )
        pages = pages.join(group, "path", "left_anti").unionByName(
            corrupt_files, allowMissingColumns=True
        )
        pages = (
            pages
            if chunks is None
            else pages.unionByName(chunks, allowMissingColumns=True)
        )
    return pages


def parse_pages(files: DataFrame) -> DataFrame:
    """Parse each file's ``text`` into ``features``, which is null unless it is a JSON object with a features array.

    Duplicate JSON keys resolve to the last value. Spark only exposes this as a config, so it is set on the session.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = evaluate_once(
        files,
        "features",
        f"{parse_json_object('text', 'features: array<variant>')}.features",
    )
    return parsed.selectExpr("*", "0L AS features_before")


def explode_features(pages: DataFrame, types: Iterable[str] = AREA_TYPES) -> DataFrame:
    """Explode the output of :func:`parse_pages` into one row per feature.

    Returns ``document_id``, ``feature_no`` within the document, ``feature_id``, the ``properties`` map and ``geom``.
    ``geom`` is null unless its geometry type is in ``types``. Spatial joins expect only polygons and points.
    """
    features = pages.selectExpr(
        "file_id AS document_id",
        "features_before",
        "posexplode(features) AS (_at, feature)",
    )
    return _unpack_features(
        features, types, "document_id", "features_before + _at + 1 AS feature_no"
    )


def read_feature_lines(
    spark: SparkSession, paths: Paths, types: Iterable[str] = AREA_TYPES
) -> DataFrame:
    """Read files with one feature per line, with or without an enclosing FeatureCollection.

    The output schema matches :func:`explode_features`. These files are splittable, so they can be any size.
    ``feature_no`` increases within a file but is not consecutive. A line that is truncated or contains an entire
    collection raises an error.
    """
    features = _extract_feature_json(_read_lines(spark, paths)).selectExpr(
        f"{landing.file_id('_metadata.file_path')} AS document_id",
        f"_metadata.file_block_start + monotonically_increasing_id() % {_ROWS_PER_TASK} AS feature_no",
        "value",
    )
    is_feature = "try_variant_get(feature, '$.type', 'string') = 'Feature'"
    parsed = evaluate_once(features, "feature", "parse_json(value)")
    validated = parsed.where(
        f"assert_true({is_feature}, 'A line holds more than one feature.') IS NULL"
    )
    return _unpack_features(validated, types, "document_id", "feature_no")


def profile_properties(features: DataFrame, *group: str) -> DataFrame:
    """Compute ``n_present``, ``n_null`` and the narrowest ``inferred_type`` fitting all values of each ``property``."""
    entries = features.selectExpr(*group, "explode(properties) AS (property, value)")
    by_type = aggregate(
        entries,
        [*group, "property", f"coalesce({json_type('value')}, 'VOID') AS type"],
        n="count(*)",
    )

    def all_match(*kinds: str) -> str:
        return f"every({is_json_kind('type', 'null', *kinds)})"

    return aggregate(
        by_type,
        [*group, "property"],
        n_present="sum(n)",
        n_null=f"sum(IF({is_json_kind('type', 'null')}, n, 0))",
        inferred_type=f"""CASE WHEN {all_match()} THEN 'string' WHEN {all_match("boolean")} THEN 'boolean'
            WHEN {all_match("integer")} THEN 'bigint' WHEN {all_match("number")} THEN 'double' ELSE 'string' END""",
    )


def infer_property_types(features: DataFrame) -> dict[str, str]:
    profiles = collect_bounded(
        profile_properties(features), MAX_PROPERTIES, "different properties"
    )
    return dict(sorted((row.property, row.inferred_type) for row in profiles))


def property_value_expr(name: str) -> str:
    return f"try_element_at(properties, {literal(name)})"


def code_value_expr(name: str) -> str:
    """Build SQL that reads an identifier property as a string. Values other than strings and integers become null."""
    return cast_json_value(property_value_expr(name), "string", "string", "integer")


def with_property_columns(
    features: DataFrame, types: Mapping[str, str], code: str | None = None
) -> DataFrame:
    """Flatten ``properties`` into one column per entry in ``types``, preceded by the identifier property ``code``.

    Column name collisions (case-insensitive) are resolved with a numeric suffix.
    """
    columns = {
        name: identifier(name)
        for name in features.columns
        if name not in ("properties", "geom")
    }
    property_exprs = {code: code_value_expr(code)} if code else {}
    for name, data_type in types.items():
        property_exprs.setdefault(
            name, f"try_cast({property_value_expr(name)} AS {data_type})"
        )
    for name, expr in property_exprs.items():
        columns[unique_column_name(name, [*columns, "geom", "box"])] = expr
    return features.selectExpr(
        *(f"{expr} AS {identifier(name)}" for name, expr in columns.items()), "geom"
    )


def geometry_json_expr(geom: str = "geom") -> str:
    """Build SQL that serializes a geom to GeoJSON, with the coordinate nesting its geometry type requires."""
    unwrapped = {4: f"{geom}.coordinates"}
    for depth in (3, 2, 1):
        unwrapped[depth] = f"get({unwrapped[depth + 1]}, 0)"
    coordinates = _case_by_type(
        f"{geom}.type",
        {
            name: f"to_json({unwrapped[depth]})"
            for name, depth in COORDINATE_DEPTHS.items()
        },
    )
    return f"""concat('{{"type":"', {geom}.type, '","coordinates":', coalesce({coordinates}, '[]'), '}}')"""


def feature_json_expr(df: DataFrame, *exclude_cols: str) -> str:
    """Build SQL that serializes a row as a single-line Feature: ``geom`` as geometry, other columns as properties.

    ``geom`` may be pre-serialized with :func:`geometry_json_expr` to avoid serializing a shared geometry for every
    row. Nulls are written explicitly. NaN and infinity are not valid JSON, so they are also written as null.
    """
    properties = []
    for field in df.schema:
        name = identifier(field.name)
        if field.name not in ("geom", *exclude_cols):
            is_float = isinstance(field.dataType, (FloatType, DoubleType))
            properties.append(
                f"IF({is_finite(name)}, {name}, NULL) AS {name}" if is_float else name
            )
    geometry = (
        "geom"
        if isinstance(df.schema["geom"].dataType, StringType)
        else geometry_json_expr()
    )
    return f"""concat('{{"type":"Feature","properties":', to_json(struct({", ".join(properties)}), {_WRITE_OPTIONS}),
        ',"geometry":', coalesce({geometry}, 'null'), '}}')"""


def write_feature_lines(
    df: DataFrame, folder: str, *partition_by: str, compress: bool = False
) -> None:
    """Write newline-delimited features to a new directory, partitioned by the ``partition_by`` columns.

    If ``compress`` is set, the files are gzipped.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    lines = df.selectExpr(
        *partition_by, f"{feature_json_expr(df, *partition_by)} AS value"
    )
    options = (
        _GZIP_OPTIONS | {"maxRecordsPerFile": FEATURES_PER_GZIP_FILE}
        if compress
        else {}
    )
    lines.write.options(**options).partitionBy(*partition_by).text(folder)


def write_features(
    df: DataFrame, path: str, as_lines: bool = False, compress: bool = False
) -> None:
    """Publish a table of any size in place of an earlier edition: as one collection, or as a folder of feature lines.

    A file system that cannot join files, such as an object store, always gets the folder. With ``compress`` either
    form is gzipped.
    """
    fs = FileSystem(df.sparkSession, path)
    if as_lines or not fs.can_join(path):
        with fs.new_edition(path) as staging_dir:
            write_feature_lines(df, staging_dir, compress=compress)
    else:
        write_collection(df, path, compress)


def write_collection(df: DataFrame, path: str, compress: bool = False) -> None:
    """Write a single FeatureCollection file, atomically replacing any existing one.

    Executors serialize the features to part files, which are concatenated without re-parsing. Each feature is on its
    own line, so the readers in this module can split the file.

    If ``compress`` is set, the file is gzipped and ``path`` must end in ``.gz``. :func:`read_exported_features` can
    still split it.
    """
    if compress and not path.endswith(gzip_parts.SUFFIX):
        raise ValueError(
            f"The name of a compressed collection must end with {gzip_parts.SUFFIX}."
        )
    fs = FileSystem(df.sparkSession, path)
    is_first_in_partition = f"monotonically_increasing_id() % {_ROWS_PER_TASK} = 0"
    lines = df.selectExpr(
        f"concat(IF({is_first_in_partition}, '', ','), {feature_json_expr(df)}) AS value"
    )
    with fs.workshop(beside=path) as staging_dir:
        lines.write.options(
            **(_GZIP_OPTIONS if compress else {"compression": "none"}),
            maxRecordsPerFile=0,
        ).text(staging_dir)
        fs.publish(
            fs.join_pieces(
                staging_dir, _COLLECTION_START, ",", _COLLECTION_END, compress
            ),
            path,
        )


def read_exported_features(
    spark: SparkSession, paths: Paths, properties: StructType | str
) -> DataFrame:
    """Read either export format, returning any partition columns, the declared ``properties`` and ``geom``."""
    lines = _extract_feature_json(_read_exported_lines(spark, paths))
    properties_schema = (
        StructType.fromDDL(properties) if isinstance(properties, str) else properties
    )
    schema = StructType.fromDDL(f"geometry {GEOM_TYPE}").add(
        "properties", properties_schema
    )
    feature = from_json(F.expr(_normalize_coordinate_depth("value")), schema)
    return evaluate_once(lines, "feature", feature).selectExpr(
        *lines.drop("value").columns, "feature.properties.*", "feature.geometry AS geom"
    )


def _normalize_coordinate_depth(line: str) -> str:
    """Build SQL that nests an exported line's coordinates four levels deep. Relies on geometry being written last."""
    cases = []
    for name, depth in COORDINATE_DEPTHS.items():
        prefix = f'"geometry":{{"type":"{name}","coordinates":'
        pattern = literal(rf"({re.escape(prefix)})(\[.+\])(?=\}}\}}\z)")
        wrapped = f"regexp_replace({line}, {pattern}, '$1{'[' * (4 - depth)}$2{']' * (4 - depth)}')"
        cases.append(
            f"WHEN contains({line}, {literal(prefix)}) THEN {wrapped if depth < 4 else line}"
        )
    return f"CASE {' '.join(cases)} ELSE {line} END"


def _read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.text(paths if isinstance(paths, str) else list(paths))


def _read_exported_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Like :func:`_read_lines`, but read a gzipped collection's parts in parallel instead of in a single task."""
    if isinstance(paths, str) and paths.endswith(gzip_parts.SUFFIX):
        fs = FileSystem(spark, paths)
        if fs.starts_with(paths, gzip_parts.PART_MARKER):
            return gzip_parts.read_lines(spark, fs.arrow_uri(paths), fs.size(paths))
    return _read_lines(spark, paths)


def _extract_feature_json(lines: DataFrame) -> DataFrame:
    """Keep feature lines and strip their leading commas, dropping the collection's header, footer and separators."""
    features = lines.where("""contains(value, '"Feature"')""")
    return features.withColumn(
        "value",
        F.expr(
            "IF(startswith(value, '{'), value, substring(value, instr(value, '{')))"
        ),
    )


def _case_by_type(type_expr: str, branches: Mapping[str, str]) -> str:
    return f"CASE {type_expr} {' '.join(f'WHEN {literal(name)} THEN {expr}' for name, expr in branches.items())} END"


def _unpack_features(
    features: DataFrame, types: Iterable[str], *passthrough_exprs: str
) -> DataFrame:
    def geom_expr(name: str) -> str:
        data_type = (
            "array<" * COORDINATE_DEPTHS[name]
            + "double"
            + ">" * COORDINATE_DEPTHS[name]
        )
        coordinates = (
            f"try_variant_get(feature, '$.geometry.coordinates', '{data_type}')"
        )
        for _ in range(4 - COORDINATE_DEPTHS[name]):
            coordinates = f"filter(array({coordinates}), members -> size(members) > 0)"
        return f"named_struct('type', '{name}', 'coordinates', coalesce({coordinates}, array()))"

    geom = _case_by_type(
        "try_variant_get(feature, '$.geometry.type', 'string')",
        {name: geom_expr(name) for name in types},
    )
    feature_id = cast_json_value(
        "try_variant_get(feature, '$.id')", "bigint", "integer"
    )
    return features.selectExpr(
        *passthrough_exprs,
        f"{feature_id} AS feature_id",
        "try_variant_get(feature, '$.properties', 'map<string, variant>') AS properties",
        f"CAST({geom} AS {GEOM_TYPE}) AS geom",
    )
