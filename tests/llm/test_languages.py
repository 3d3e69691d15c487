from __future__ import annotations

import itertools

import numpy as np

from formshift.llm.languages import best_path, identify, identify_documents, learn
from tests.llm.rows import documents, odd_texts


def test_best_path_equals_all_paths():
    random = np.random.default_rng(3)
    for _ in range(60):
        scores, penalty = random.normal(0, 2, (6, 3)), random.uniform(0, 4)

        def worth(path, scores=scores, penalty=penalty):
            return sum(scores[i, p] for i, p in enumerate(path)) - penalty * sum(a != b for a, b in itertools.pairwise(path))

        assert np.isclose(worth(best_path(scores, penalty)), max(map(worth, itertools.product(range(3), repeat=6))))


def test_two_halves_beat_a_language_that_fits_both():
    halves = np.array([[4.5, -10, 0], [4.5, -10, 0], [-10, 4.5, 0], [-10, 4.5, 0]])
    assert best_path(halves, 12.0).tolist() == [0, 0, 1, 1]  # two gains of 9 for one change
    assert best_path(halves, 19.0).tolist() == [2, 2, 2, 2]


def test_spans_of_two_languages_and_scripts(spark):
    # Made-up samples of three languages, one of them in another script.
    english, german, russian = "the weather was with them " * 9, "der schöne Tag zwischen euch " * 9, "это просто слова здесь " * 9
    model = learn(documents(spark, [(1, english, "en"), (2, german, "de"), (3, russian, "ru"), (4, None, "fr"), (5, "x", None)]))
    assert model.languages == ["de", "en", "ru"]
    path, letters = model.spans("the weather was with them the weather der schöne Tag zwischen euch der schöne Tag")
    assert [model.languages[i] for i in path] == ["en"] * 7 + ["de"] * 8
    assert model.identify("вода")[0] == "ru" and len(letters) == 15
    found = {r.doc_id: r.lang_pred for r in identify(documents(spark, odd_texts(), "lang_pred score"), model).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[4] in model.languages and found[6] in model.languages
    assert learn(documents(spark, [])).identify("text") == ("und", 0.0)


def test_letters_of_every_plane(spark):
    # Made-up samples: rare ideographs, and words in mathematical letters.
    model = learn(documents(spark, [(1, "the weather " * 20, "en"), (2, "漢字 𠀀𠀁𠀂 " * 20, "zh")]))
    assert model.identify("𠀀𠀁")[0] == "zh"
    assert model.identify("𝒜𝒷")[0] == "en"
    assert model.identify("🙂 12") == ("und", 0.0)


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = identify_documents(spark, sf_dir).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
