"""The jobs print rows and schema only when asked to."""

from __future__ import annotations

import os

from kopek.jobs.file_packing import run_file_packing
from kopek.jobs.tag_frequency import run_tag_frequency


def test_previews_are_opt_in(spark, scratch_dir, capsys):
    source = os.path.join(scratch_dir, "pages")
    os.makedirs(source)
    with open(os.path.join(source, "a.html"), "w", encoding="utf-8") as page:
        page.write("<p>\n  <b>\n")
    for rows in (0, 5):
        run_file_packing(
            spark, input_path=source, mask="*.html", output_path=scratch_dir + "/packed", preview_rows=rows
        )
        run_tag_frequency(spark, input_path=source, output_path=scratch_dir + "/tags", preview_rows=rows)
        printed = capsys.readouterr().out
        assert ("filename" in printed, "Count" in printed) == (rows > 0, rows > 0)
