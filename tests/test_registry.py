from rill.__main__ import main
from rill.jobs import registry


def test_every_registered_job_is_callable():
    jobs = registry()
    assert len(jobs) > 50
    assert all(callable(fn) for fn in jobs.values())


def test_list_command(capsys):
    assert main(["list"]) == 0
    assert "download_counts_first" in capsys.readouterr().out.split()
