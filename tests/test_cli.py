import os

import pytest

from linkgraph.cli import find_job, main


def test_cli_runs_a_job_and_writes_its_result(spark, data_dir, scratch, capsys):
    out = os.path.join(scratch, "out")
    main(["edge_cleaning_report", os.path.join(data_dir, "sf0.001"), "--output", out, "--show", "4"])
    assert "kept" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == 4


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_cli_ranks_text_files_into_a_named_folder_and_continues(spark, scratch, capsys):
    os.makedirs(f"{scratch}/texts")
    with open(f"{scratch}/texts/links", "w") as file:
        file.write("1,1,2,3\n2,1,3\n3,1,1\n4,1\nbad\n")
    call = ["rank_adjacency_converged", f"{scratch}/tables", "--run", f"{scratch}/run"]
    main([*call, "--text", f"adjacency_lines={scratch}/texts"])
    first = capsys.readouterr().out
    main(call)
    assert capsys.readouterr().out == first
    folder = f"{scratch}/run/rank_adjacency_converged"
    lines = [name for name in os.listdir(f"{folder}/ranking") if name.startswith("ranks_text")]
    assert len(lines) == 1
    assert {r["value"].split(",")[0] for r in spark.read.text(f"{folder}/ranking/{lines[0]}").collect()} == {"(1", "(2", "(3", "(4"}


def test_cli_rejects_rounds_where_ranks_converge():
    with pytest.raises(SystemExit):
        main(["rank_adjacency_converged", "/nowhere", "--rounds", "3"])
