"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Blood panel result columns, in the order the lab reports them.
PANEL_TESTS = (
    "ferritin",
    "haemoglobin",
    "adjusted_calcium",
    "vitamin_d",
    "vitamin_b12",
    "crp",
    "creatine_kinase",
    "tsh",
    "free_t4",
    "cortisol",
    "testosterone_ia",
    "oestradiol",
    "lh",
    "fsh",
    "progesterone",
    "gfr",
)

SCHEMAS = {
    "people": (
        "record_id bigint, user_id bigint, about string, first_name string, surname string, "
        "date_of_birth string, start_date string"
    ),
    "weigh_ins": (
        "entry_id bigint, user_id bigint, about string, start_date string, weight_kg double, "
        "entered_at timestamp"
    ),
    "trackpoints": (
        "upload_id bigint, file_name string, point_seq bigint, point_time timestamp, "
        "distance_meters double, heart_rate double, cadence double, speed double, watts double, "
        "arrived_at timestamp"
    ),
    "ride_files": "upload_id bigint, file_name string, arrived_at timestamp, xml_text string",
    "lab_panels": (
        "panel_id bigint, reg_no string, date_time_received timestamp, "
        + "".join(f"{test} string, " for test in PANEL_TESTS)
        + "lab_comment string, reported_at timestamp"
    ),
    "lab_workbooks": (
        "workbook_id bigint, file_name string, arrived_at timestamp, xlsx_bytes binary"
    ),
    "lab_roster": (
        "lab_id string, first_name string, last_name string, store_surname string, sex string, "
        "age int"
    ),
    "lab_ranges": (
        "row_seq bigint, test string, units string, lower_ref_limit double, "
        "upper_ref_limit double, comments string, phase string"
    ),
    "cycle_surveys": "about string, contraception string, cycle_start string, day_of_cycle int",
    "booking_slots": (
        "site_id bigint, feed string, week_start date, surname string, practitioner string, "
        "start_date string, start_time string, end_date string, end_time string, notes string"
    ),
    "booking_files": (
        "file_id bigint, site_id bigint, file_name string, arrived_at timestamp, csv_text string"
    ),
    "encoder_files": "file_id bigint, file_name string, arrived_at timestamp, csv_text string",
}


@dataclass(frozen=True)
class InputTables:
    """Reads input tables from `data_dir`, which has a `<name>.parquet` file or folder for each."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
