"""From archives to loaded act lines. The damaged archives in here are made up for the tests."""

import base64
import io
import tracemalloc
import zipfile
from datetime import date
from tallydock.jobs.backfill import backfill_fbs_acts
from tallydock.sinks.catalog import FBS_ACTS
from tallydock.sinks.table import Table
from tallydock.sources import unzip
from tests.support.archives import act, workbook_from_xml, build_zip
from tests.support.compare import collect_sorted
from tests.support.landing import at, make_document_list_page, download


def test_backfill_resumes_pending_days_and_is_idempotent(spark, landing, out_dir):
    days = {"newer": "2025-09-30", "older": "2025-09-28", "outside": "2025-09-27"}
    for i, (name, day) in enumerate(days.items()):
        landing.add(
            document_responses=[
                make_document_list_page(i, [name], day=day, run_id=name)
            ],
            act_downloads=[
                download(9 - i, {f"{name}.zip": act([[i, 11, None, "s", 1]])})
            ],
        )
    table = Table(spark, out_dir, FBS_ACTS)

    def run_backfill(**kwargs):
        return collect_sorted(
            backfill_fbs_acts(spark, landing.path, out_dir=out_dir, days=3, **kwargs)
        )

    assert run_backfill(most_days=1) == [(date(2025, 9, 30), 1, 1)]
    progress = run_backfill()
    assert progress == [
        (date(2025, 9, 28), 2, 1),
        (date(2025, 9, 29), 2, 0),
        (date(2025, 9, 30), 1, 1),
    ]
    assert collect_sorted(table.read(), "document", "document_number") == [
        ("newer.zip", "None")
    ]
    version = table.storage.version()
    assert run_backfill() == progress and table.storage.version() == version


def test_sheet_over_one_gib_is_streamed_with_bounded_memory():
    template = zipfile.ZipFile(io.BytesIO(workbook_from_xml("ROWS")))
    large_workbook = io.BytesIO()
    with zipfile.ZipFile(
        large_workbook, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        for name in template.namelist():
            prefix, placeholder, suffix = template.read(name).partition(b"ROWS")
            with archive.open(name, "w") as member:
                member.write(prefix)
                for i in range(1050 if placeholder else 0):
                    member.write(b"<row>%s<c><v>%d</v></c></row>" % (b" " * 2**20, i))
                member.write(suffix)
    document = build_zip({"act.xlsx": large_workbook.getvalue()})

    tracemalloc.start()
    (parsed_workbook,) = unzip._iter_workbooks(document)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        parsed_workbook["sheet"] == [(i + 1, [(1, str(i))]) for i in range(1050)]
        and peak_bytes < 2**25
    )
