"""Test cleanup of the shared checkpoint directory on application exit."""

import subprocess
import sys
from pathlib import Path

import knockwatch

APPLICATION_SCRIPT = """
import sys
from knockwatch.session import create_session, materialize

spark = create_session("local[1]", {"spark.checkpoint.dir": sys.argv[1]})
print(len(materialize(spark.range(3)).collect()))
"""


def test_application_deletes_only_its_own_materialized_data_on_exit(tmp_path):
    other_run_dir = tmp_path / "knockwatch" / "scratch-of-another-run"
    other_run_dir.mkdir(parents=True)
    command = [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)]
    repo_root = Path(knockwatch.__file__).parents[1]
    # The JVM inherits the output pipes, so this call blocks until the JVM has also exited.
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=300, check=True
    )
    assert result.stdout.split()[-1] == "3" and list(
        other_run_dir.parent.iterdir()
    ) == [other_run_dir]
