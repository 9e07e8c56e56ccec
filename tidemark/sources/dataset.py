"""Input tables for a single storm, stored as ``<table>.parquet`` under one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.geometry import GEOM_TYPE

SCHEMAS = {
    "damage_reports": """report_id bigint, batch_id bigint, channel string, received_at timestamp_ntz,
        reported_at timestamp_ntz, address string, city string, zip_code string, no_electricity boolean,
        basement_flooded boolean, roof_damaged boolean, insurance boolean, bin string, latitude double,
        longitude double""",
    "report_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "building_footprints": f"""footprint_id bigint, bin string, building_name string, built_year int,
        roof_height_ft double, ground_elev_ft double, edited_at timestamp_ntz, geom {GEOM_TYPE}""",
    "community_districts": f"district_id bigint, district_code int, borough string, geom {GEOM_TYPE}",
    "footprint_documents": "document_id bigint, fetched_at timestamp_ntz, geojson_text string",
    "district_documents": "document_id bigint, fetched_at timestamp_ntz, geojson_text string",
    "flood_extents": f"""extent_id bigint, survey_id bigint, observed_at timestamp_ntz, depth_ft double,
        geom {GEOM_TYPE}""",
    "address_points": """address_id bigint, house_number string, street string, zip_code string, bin string,
        latitude double, longitude double""",
    "inspections": """inspection_id bigint, bin string, inspected_at timestamp_ntz, received_at timestamp_ntz,
        placard string, findings string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
