"""The command line runs the ETL from raw folders into a warehouse."""

from __future__ import annotations

import tempfile

from starflow.__main__ import main
from starflow.plans.warehouse import Warehouse
from starflow.schemas import SONGPLAYS, USERS
from tests import fixtures as fx


def test_etl_command(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fx.write_tree(root + "/log", {"2019/01/a.json": "\n".join(fx.EVENTS) + "\n"})
    fx.write_tree(root + "/song", {f"A/B/{i}/x.json": b for i, b in enumerate(fx.SONGS)})
    fx.manifest(spark).write.parquet(root + "/manifest.parquet")
    args = ["etl", "--warehouse", root + "/wh", "--database", "cli_music",
            "--log-folder", root + "/log", "--manifest", root + "/manifest.parquet",
            "--song-folder", root + "/song", "--reset"]
    assert main(args) == 0
    wh = Warehouse(spark, "cli_music", root + "/wh")
    assert wh.read(SONGPLAYS).count() == 5 and wh.read(USERS).count() == 4
    assert main(["list"]) == 0
