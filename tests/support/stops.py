"""Simulate a job crash by injecting a failure at a given commit."""

from contextlib import contextmanager

import pytest

from tallydock.folders import Folder


def fail_before_commit(table: str):
    """Inject and expect a failure just before the job commits to the table whose path ends in ``table``."""
    return _inject_commit_failure(table, committed=False)


def fail_after_commit(table: str):
    """Inject and expect a failure just after the job commits to the table whose path ends in ``table``."""
    return _inject_commit_failure(table, committed=True)


@contextmanager
def _inject_commit_failure(table: str, committed: bool):
    original_publish = Folder.publish_json

    def publish_with_failure(folder: Folder, name: str, content: dict) -> None:
        is_target = folder.path.endswith(table)
        if committed or not is_target:
            original_publish(folder, name, content)
        if is_target:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(Folder, "publish_json", publish_with_failure)
        yield
