from itertools import count
from pathlib import Path

import pytest

from cineshard.sources.filesystem import FileSystem
from cineshard.sources.output import OutputFolder
from tests.support import Stop

DATASET_NAMES = ("a", "b/c")


def publish(output: OutputFolder, text: str, label: str | None = None) -> None:
    with output.commit(label) as staging:
        for name in DATASET_NAMES:
            Path(staging.path(name)).mkdir()
            Path(staging.path(name), "part").write_text(text)


def read_contents(root: Path) -> list[str]:
    return [Path(root, name, "part").read_text() for name in DATASET_NAMES]


def test_failed_job_publishes_nothing(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(Stop), output.commit() as staging:
        Path(staging.path("a")).mkdir()
        raise Stop
    assert [path.name for path in tmp_path.rglob("*")] == ["_drafts"]


def test_overwritten_data_is_backed_up(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    publish(output, "old")
    publish(output, "new")
    assert read_contents(tmp_path) == ["new", "new"]
    assert [part.read_text() for part in tmp_path.glob("_replaced/**/part")] == [
        "old",
        "old",
    ]


def test_rejects_duplicate_commit_label(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    publish(output, "first", "batch-0")
    assert output.has_committed("batch-0")
    with pytest.raises(FileExistsError):
        publish(output, "second", "batch-0")


@pytest.mark.parametrize("moves", range(6))
def test_commit_is_atomic_when_interrupted_between_moves(
    spark, tmp_path, monkeypatch, moves
):
    publish(OutputFolder(spark, str(tmp_path)), "old")
    original_move = FileSystem.move
    call_counter = count()

    def fail_on_nth_move(fs, source, target):
        if next(call_counter) == moves:
            raise Stop
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", fail_on_nth_move)
    with pytest.raises(Stop):
        publish(OutputFolder(spark, str(tmp_path)), "new", "step")

    committed = OutputFolder(spark, str(tmp_path)).has_committed("step")
    assert committed == (moves > 0)
    assert read_contents(tmp_path) == ["new" if committed else "old"] * 2
