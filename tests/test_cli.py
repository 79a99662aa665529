import re
from pathlib import Path

from clickwake.cli import build_parser, discover_commands, flags_to_kwargs, main
from clickwake.operators.windows import Windows
from clickwake.streaming.job import RunOptions
from tests.support import to_multiset


def test_command_discovery_includes_jobs_and_queries_but_not_helpers():
    assert {"rank-urls", "top-urls-stream", "import-click-lines"} <= set(
        discover_commands()
    )
    assert not {"url-counts", "replay-views", "leaderboard-table"} & set(
        discover_commands()
    )


def test_flags_map_to_scalar_and_dataclass_parameters():
    command = "rank-urls --views in --output out --state st --places 3 --slide-ms 1000 --drain"
    assert flags_to_kwargs(build_parser().parse_args(command.split())) == {
        "views": "in",
        "output": "out",
        "state": "st",
        "places": 3,
        "windows": Windows(10_000, 1_000),
        "disorder_ms": 0,
        "options": RunOptions(drain=True),
    }


def test_command_runs_and_saves_result(spark, tmp_path):
    (tmp_path / "a.txt").write_text("to be  to\n")
    path_flags = {"--texts": "a.txt", "--output": "counts", "--save": "copy"}
    main(
        [
            "count-words",
            "--no-keep-empty",
            *(f"{k}={tmp_path / v}" for k, v in path_flags.items()),
        ]
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "copy"))) == to_multiset(
        [("to", 2), ("be", 1)]
    )
