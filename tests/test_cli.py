import os

import pytest

from tabwright.__main__ import main
from tests.conftest import data_root


def test_main_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "out")
    main(["courses.sections_without_instructor", os.path.join(data_root(), "sf0.01"), out])
    assert spark.read.parquet(out).count() == 33
