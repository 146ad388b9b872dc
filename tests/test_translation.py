"""Author attributes translated by made-up lookups in two languages."""

from __future__ import annotations

from lectern.operators.details import translate_authors


def test_each_language_gives_its_own_labels(spark):
    frame = lambda rows, columns: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()).replace("author_id string", "author_id long"))
    parts = {"birth": frame([(1, "q1", "rome", "italy"), (2, "q2", "oslo", "norway")], "author_id author pob sob"),
             "death": frame([("q1", "rome", "italy"), ("q2", "rome", "italy")], "author deathplace deathplacecountry"),
             "occupation": frame([("q1", "poet"), ("q1", "priest"), ("q2", "poet")], "author occupation"),
             "gender": frame([("q1", "f"), ("q2", "m")], "author gender"),
             "language": frame([("q1", "la"), ("q2", "no")], "author language")}
    words = {"cities": {"rome": ("Rome", "Rom"), "oslo": ("Oslo", None)}, "countries": {"italy": ("Italie", "Italien"), "norway": ("Norvège", "Norwegen")},
             "occupations": {"poet": ("poète", "Dichterin"), "priest": ("prêtre", "Priesterin")},
             "genders": {"f": ("féminin", "weiblich"), "m": ("masculin", "männlich")}, "languages": {"la": ("latin", "Latein"), "no": ("norvégien", "Norwegisch")}}
    lookups = frame([(kind, item, label, lang) for kind, items in words.items() for item, labels in items.items()
                     for lang, label in zip(("fr", "de"), labels) if label], "kind item label lang")

    french = {r["author_id"]: r.asDict() for r in translate_authors(parts, lookups, "fr").collect()}
    german = {r["author_id"]: r.asDict() for r in translate_authors(parts, lookups, "de").collect()}
    assert set(french) == {1, 2} and set(german) == {1}  # Oslo has no German label
    assert french[1] == {"author_id": 1, "author_q": "q1", "author_positions": "poète, prêtre", "author_gender": "féminin",
                         "author_birth_city": "Rome", "author_death_city": "Rome", "author_languages": "latin",
                         "author_birth_states": "Italie", "author_death_country": "Italie"}
    assert german[1]["author_positions"] == "Dichterin, Priesterin" and german[1]["author_birth_states"] == "Italien"
