"""Tests that the README example runs as written."""

import re
from pathlib import Path

from foldwise.sources.tables import read_table


def test_readme_example_runs(spark, folder):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"passengers": read_table(spark, folder, "passengers")}
    exec(example, namespace)
    assert namespace["auc"].first().auc > 0.7 and namespace["thresholds"].count() == 21
    assert (
        namespace["reasons"].count()
        == len(namespace["features"]) * namespace["split"].n_test
    )
