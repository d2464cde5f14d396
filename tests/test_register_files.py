"""Test file-level validation of register downloads. All files, including malformed ones, are synthetic."""

from tests.results import collect_ordered
from tests.rows import REGISTER_HEADER, download, write_landing_files
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.register import COLUMN_HEADERS
from vacancylake.sources.register_files import check_register_files, save_download


def test_counts_multiline_records_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    downloads = [
        download(1),
        download(2),
        download(3, http_status=206),
        download(4, http_status=None),
    ]
    landing = LandingZone(
        session, write_landing_files(tmp_path, register_downloads=downloads)
    )
    csv_records = '"A ""B"", C","Up\r\n\r\nNorth\n",,x,y\r\n\r\n"",Nameless,,x,y\r\n5" Disks,C:\\\r\n'
    save_download(
        landing, 1, [f"\ufeff{REGISTER_HEADER}\r\n{csv_records * 100}".encode()]
    )
    save_download(
        landing, 2, [b'Route,"Organisation Name"\r\nSkilled Worker\r\nx, \r\n']
    )
    save_download(landing, 3, [b"<html>\r\nSorry"])

    headers = list(COLUMN_HEADERS.values())
    assert collect_ordered(check_register_files(landing)) == [
        (1, "superseded", [], 300, 100, 200, 100),
        (2, "current", headers[1:4], 2, 1, 1, 1),
        (3, "failed", headers, 1, 0, 0, 1),
        (4, "failed", headers, 0, 0, 0, 0),
    ]


def test_returns_no_rows_without_downloads(landing):
    assert check_register_files(landing).count() == 0
