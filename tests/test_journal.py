import pytest

from rollbook.sources import journal
from rollbook.sources.filesystem import StoragePath
from rollbook.sources.journal import Change, Journal

STEPS = [Change("apply", f"step\n{i}") for i in range(11)]
# With four entries per bundle, the "withdraw" entry rolls back the last entry of the previous bundle.
HISTORY = [
    Change("apply", "forgotten"),
    Change("load"),
    *STEPS[:2],
    Change("withdraw"),
    *STEPS[2:],
]
ACTIVE_CHANGES = [Change("load"), STEPS[0], *STEPS[2:]]


@pytest.fixture
def folder(spark, tmp_path, monkeypatch) -> StoragePath:
    monkeypatch.setattr(journal, "ENTRIES_PER_BUNDLE", 4)
    return StoragePath(spark, str(tmp_path))


def record_all(writer: Journal, changes: list[Change]) -> None:
    for change in changes:
        writer.changes()
        writer.record(change)


@pytest.mark.parametrize("restart_at", [0, 3, 4, 6])
def test_long_journal_is_read_in_bundles(spark, folder, monkeypatch, restart_at):
    record_all(Journal(folder), HISTORY[:restart_at])
    record_all(Journal(folder), HISTORY[restart_at:])
    read_paths = []
    original_read_text = StoragePath.read_text
    monkeypatch.setattr(
        StoragePath,
        "read_text",
        lambda path: read_paths.append(path) or original_read_text(path),
    )

    assert Journal(folder).changes() == ACTIVE_CHANGES
    assert len(read_paths) == sum(divmod(len(HISTORY), 4))
    assert spark.read.schema("action string").json(str(folder)).count() == len(HISTORY)


def test_crash_before_bundle_write_loses_no_entries(folder, monkeypatch):
    original_create_text = StoragePath.create_text

    def fail_on_bundle_write(path: StoragePath, text: str) -> None:
        if str(path).endswith(".jsonl"):
            raise InterruptedError
        original_create_text(path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "create_text", fail_on_bundle_write)
        record_all(Journal(folder), HISTORY)
    record_all(Journal(folder), HISTORY[4:])
    assert Journal(folder).changes() == ACTIVE_CHANGES


def test_stale_writer_conflicts_at_bundle_boundary_and_catches_up(folder):
    record_all(Journal(folder), HISTORY[:3])
    stale_writer = Journal(folder)
    stale_writer.changes()
    record_all(Journal(folder), HISTORY[3:])
    with pytest.raises(FileExistsError):
        stale_writer.record(Change("apply", "too late"))
    assert stale_writer.changes() == Journal(folder).changes() == ACTIVE_CHANGES
