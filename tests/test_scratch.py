from types import SimpleNamespace

import pytest

from martworks.files import HadoopFileSystem
from martworks.scratch import materialize, scratch_space, get_checkpoint_dir


def test_scratch_cleanup_deletes_only_current_process_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    fs = HadoopFileSystem(spark, checkpoint_dir)
    fs.write_text(f"{checkpoint_dir}/of-another-run", "kept")
    with scratch_space(spark):
        scratch_files = materialize(spark.range(3)).inputFiles()
    assert scratch_files and all(
        path.startswith(f"file://{checkpoint_dir}/") for path in scratch_files
    )
    assert not any(map(fs.exists, scratch_files))
    assert fs.read_text(f"{checkpoint_dir}/of-another-run") == "kept"


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = f"{tmp_path}/folder/record"
    fs.write_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.write_text(path, "second")
    assert fs.read_text(path) == "first"
    assert {entry.name for entry in (tmp_path / "folder").iterdir()} == {
        "record",
        ".record.crc",
    }
