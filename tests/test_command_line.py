"""End-to-end CLI tests for the jobs, using handwritten input files. All data is synthetic."""

import re

import pytest

from emberline.__main__ import COMMANDS, main
from emberline.jobs.merge import CurrentRatings
from tests.odd_tables import make_log_line, make_message
from tests.support import assert_same_rows, make_lines_df, session_settings


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command in the test session and return its stdout, restoring the session time zone afterwards."""

    def run_command(*args) -> str:
        with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def write(tmp_path):
    def write_file(name: str, *lines: str):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))
        return path

    return write_file


@pytest.mark.parametrize("arguments", [[], list("abcdef")], ids=["too few", "too many"])
@pytest.mark.parametrize("command", COMMANDS)
def test_invalid_arguments_exit_with_usage_message(capsys, command, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([command, *arguments])
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith(f"usage: emberline {command}")


def test_word_count_writes_each_run_to_separate_directory(run, write, tmp_path):
    write("in/a.txt", "to be, or not to")
    stdout = "".join(
        run("word-count", tmp_path / "in", tmp_path / "out") for _ in range(2)
    )
    run_dirs = list(tmp_path.glob("out/run/*/txt"))
    assert len(run_dirs) == 2
    for run_dir in run_dirs:
        lines = sorted(
            line
            for part_file in run_dir.glob("part-*")
            for line in part_file.read_text().splitlines()
        )
        assert str(run_dir) in stdout and lines == [
            "(be,,1)",
            "(not,1)",
            "(or,1)",
            "(to,2)",
        ]


def test_word_export_writes_single_files_and_never_overwrites(run, write, tmp_path):
    write("in/a.txt", "a b")
    write("in/b.txt", "a")
    run("word-export", tmp_path / "in", tmp_path / "out", "--single-file")
    part_files = sorted(tmp_path.glob("out/*/part-*"))
    assert [part_file.parent.name for part_file in part_files] == [
        "avro",
        "csv",
        "json",
        "parquet",
    ]
    assert sorted(part_files[1].read_text().split()) == ["a,2", "b,1"]
    assert '{"value":"a","count":2}' in part_files[2].read_text().split()
    with pytest.raises(SystemExit, match="csv already exists"):
        run("word-export", tmp_path / "in", tmp_path / "out")


def test_traffic_report_truncates_average_and_usage_report_does_not(
    spark, run, write, tmp_path
):
    log_path = write(
        "access.log",
        make_log_line(size="3"),
        make_log_line(size="4"),
        make_log_line(size="-"),
    )
    run("traffic-report", log_path, "--output", tmp_path / "traffic")
    stdout = run("usage-report", log_path, "--output", tmp_path / "usage")
    assert "content_size: long" in stdout and "192.0.2.1" in stdout
    assert (
        spark.read.parquet(f"{tmp_path}/traffic").filter("item = 'avg'").first().amount
        == 3
    )
    assert (
        spark.read.parquet(f"{tmp_path}/usage").filter("item = 'avg'").first().mean
        == 3.5
    )


def test_report_prints_all_rows(run, write):
    clients = [f"client-{i}." for i in range(300)]
    stdout = run(
        "usage-report",
        write(
            "access.log",
            *(make_log_line(client) for client in clients for _ in range(251)),
        ),
    )
    assert all(
        re.search(rf"client +{re.escape(client)} +251", stdout) for client in clients
    )


def test_session_ends_only_when_max_gap_is_exceeded(spark, run, write, tmp_path):
    timestamps = [
        f"05/Feb/2024:09:00:{second:02} +0000" for second in (41, 0, 10, 20, 30)
    ]
    log_path = write(
        "access.log", *(make_log_line(time=timestamp) for timestamp in timestamps)
    )
    assert "Stored 2 visits" in run(
        "log-sessions", log_path, tmp_path / "visits", "--longest-gap", 10
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/visits").select("requests", "endpoints"),
        [(4, 1), (1, 1)],
    )


def test_orders_are_printed_and_registered_as_view(spark, run, write):
    orders_path = write(
        "orders.json",
        '{"paymentType": "cash", "orderTotal": 2, "shipping": {"days": [1]}}',
        "broken",
    )
    assert "orderTotal: double" in run("purchase-stats", orders_path)
    assert_same_rows(
        spark.sql("SELECT paymentType, orderTotal FROM buyings"),
        [("cash", 2.0), (None, None)],
    )
    assert "[1]" in run(
        "order-sql", orders_path, "--sql", "SELECT shipping.days FROM buyings"
    )
    stdout = run("json-inspect", orders_path)
    assert "OBJECT<days: ARRAY<BIGINT>>" in stdout and '"cash"' in stdout


def test_lens_files_do_not_require_id_column(run, write):
    header = "f0;f1;f2;f3;f4;f5;f6;f7;f8;label"
    rows = [
        "1;0;0;1;0;1;0;0;1;5",
        "0;1;0;0;1;0;1;1;0;2",
        "0;1;0;0;1;0;?;1;0;7",
        "1;0;0;1;0;1;0;0;1;",
    ]
    assert "call for lens 5" in run(
        "lens-classifier", write("lenses.csv", header, *rows)
    )


def test_plot_files_require_all_columns_except_id(spark, run, write, tmp_path):
    def write_plots_csv(num_columns: int):
        return write(
            f"{num_columns}.csv",
            ",".join("x" * num_columns),
            *[",".join(map(str, range(num_columns)))] * 2,
        )

    run("ingest", "plots", write_plots_csv(55), tmp_path / "table")
    accepted_df = spark.read.parquet(f"{tmp_path}/table/outcome=accepted").drop("fault")
    assert_same_rows(
        accepted_df,
        [(sample_id, list(map(float, range(54))), 54.0) for sample_id in (0, 1)],
    )
    with pytest.raises(SystemExit, match="has 54 columns"):
        run("cover-classifier", write_plots_csv(54))


def test_missing_input_or_existing_output_exits_with_short_error(run, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        run("traffic-report", tmp_path / "absent")
    with pytest.raises(SystemExit, match="already exists"):
        run("traffic-report", tmp_path / "absent", "--output", tmp_path)


def test_spam_filter_reads_directory_of_eml_files(spark, run, write, tmp_path):
    bodies = [b"win cash now", b"meeting notes"]
    for i in range(20):
        write(f"mail box/m {i}.eml", make_message(bodies[i % 2]).decode())
    manifest_path = write("labels", *(f'{i % 2} "m {i}.eml"' for i in range(22)))
    run(
        "spam-filter",
        manifest_path,
        tmp_path / "mail box",
        "--output",
        tmp_path / "report",
    )
    assert {
        row.accuracy for row in spark.read.parquet(f"{tmp_path}/report").collect()
    } == {1.0}
    run("ingest", "mail", tmp_path / "mail box", tmp_path / "bodies")
    assert (
        spark.read.parquet(f"{tmp_path}/bodies")
        .filter("file_name = 'm 1.eml'")
        .first()
        .body
        == "meeting notes\n"
    )


def test_recommender_accepts_users_and_count_options(spark, run, write, tmp_path):
    rating_lines = [
        f"{user_id}::{movie_id}::{movie_id}::0"
        for user_id in range(12)
        for movie_id in range(1, 6)
    ]
    ratings = write("ratings.dat", *rating_lines, "user::movie::stars::time")
    movies = write(
        "movies.dat",
        "5::Zebra (2001)::A",
        "4::Second::A",
        "5::Apple (2002)::A",
        "3::Third (1999)::A",
    )
    stdout = run(
        "movie-recommender",
        ratings,
        movies,
        "--users",
        3,
        99,
        "--count",
        2,
        "--output",
        tmp_path / "out",
    )
    assert (
        "Set aside 1 rating and 0 movie lines" in stdout
        and "Best settings: {'rank'" in stdout
    )
    (row,) = spark.read.parquet(f"{tmp_path}/out").collect()
    titles = [entry.rpartition(" - ")[0] for entry in row.recommendations]
    assert (row.user_id, titles) == (3, ["Zebra (2001)", "Apple (2002)", "Second (-1)"])


def test_merge_watch_and_query_commands(spark, run, odd, tmp_path):
    make_lines_df(spark, ["1::2::3::4"]).write.parquet(f"{tmp_path}/batch")
    run("merge", "ratings", tmp_path / "batch", tmp_path / "table", "first")
    assert_same_rows(
        CurrentRatings(spark, f"{tmp_path}/table").read(), [(1, 2, 3.0, 4, 0)]
    )
    assert "over-limit" in run(
        "watch", "heavy-clients", odd.folder, tmp_path / "stream"
    )
    assert "over-limit" in run("query", odd.folder, "--name", "log_heavy_clients")
    assert "film 19" in run(
        "query", odd.folder, "--sql", "SELECT textCleaner(title) FROM movies"
    )
