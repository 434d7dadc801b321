"""The trained entity tagger: held-out token accuracy against gazetteer labels."""

from __future__ import annotations

import os
import random
import re
import uuid
from pathlib import Path

from newsflow.functions.text import fold_value
from newsflow.operators import enrich as en


def test_own_tagger_is_made_once_in_each_worker(spark, tmp_path):
    folder = str(tmp_path)

    def make():
        (Path(folder) / f"{os.getpid()}-{uuid.uuid4().hex}").touch()
        return lambda text: [(word, "LONG" if len(word) > 3 else "SHORT") for word in text.split()]

    # Made-up texts over more tasks than there are workers.
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(["an orbiter flies", "", None, "to it"] * 20)], "id int, summary string")
    got = en.with_tagged_entities(texts.repartition(24), make, ("LONG",)).collect()
    want = ["orbiter (LONG), flies (LONG)", "No entities", "No entities", "No entities"]
    assert all(r.entities == want[r.id % 4] for r in got) and len(got) == 80
    makers = [path.name.split("-")[0] for path in tmp_path.iterdir()]
    assert len(makers) == len(set(makers)) >= 1
