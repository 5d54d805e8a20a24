import shutil

import pytest

from cineshard.jobs.deploy import deploy_site_fragments


@pytest.fixture(scope="package")
def deployed(spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sites")
    deploy_site_fragments(spark, odd_dir, str(folder))
    return folder


@pytest.fixture
def sites(deployed, tmp_path):
    """Return a per-test copy of the edge-case deployment that is safe to modify."""
    return shutil.copytree(
        deployed, tmp_path / "sites", ignore=shutil.ignore_patterns("*.crc")
    )
