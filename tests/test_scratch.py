"""Intermediate results are written to the cluster's shared folder."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from railhouse.scratch import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    create_scratch_folder,
    get_shared_folder,
)


def test_checkpoints_and_scratch_tables_use_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    existing_checkpoints = set(Path(shared_folder).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(Path(shared_folder).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert create_scratch_folder(spark).path.startswith(shared_folder)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder_setting(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)
