"""Entered credits find one title and one person, or tell how many they may mean.  All names are made up for the test."""

from relform.plans.catalog_edits import match_credits, merge_people


def test_every_credit_gives_one_row(spark):
    tables = {
        "titulos": spark.createDataFrame([(1, "s1"), (2, "s2"), (3, "s2")], "id_titulo bigint, show_id string"),
        "personas": spark.createDataFrame(
            [(1, "José Ruiz"), (2, "Jose Ruiz"), (3, "Łukasz Å"), (4, "ANA"), (5, "Ána"), (6, "Zoë")],
            "id_persona bigint, nombre_completo string"),
    }
    entered = [
        (1, " s1 ", "Jose Ruiz "),        # exact, although another name is alike
        (2, "s1", "JOSÉ RUIZ"),                # alike to two people
        (3, "s1", "łukasz Å"),           # decomposed accent and other case
        (4, "s2", "zoe"),                      # two titles share the show id
        (5, "S1", "Zoë"),                # case matters in show ids
        (6, "s1", "Lukasz A"),                 # the stroke of Ł is no accent
        (7, "s1", "ana"), (8, "s1", "ana"), (9, "s1", ""),
    ]
    credits = spark.createDataFrame(entered, "credit_id bigint, show_id string, person_name string")
    assert sorted(map(tuple, match_credits(tables, credits).collect())) == [
        (1, 1, 1, 1, 2), (2, 1, 1, 2, None), (3, 1, 1, 1, 3), (4, 2, None, 1, 6), (5, 0, None, 1, 6),
        (6, 1, 1, 0, None), (7, 1, 1, 2, None), (8, 1, 1, 2, None), (9, 1, 1, 0, None)]


def test_spellings_of_one_person_are_merged(spark):
    tables = {
        "personas": spark.createDataFrame(
            [(1, "Jose Ruiz"), (2, "José Ruiz"), (3, "JOSE RUIZ"), (4, "Zoe"), (5, "Zoë"), (6, "Lukasz"), (7, "Łukasz")],
            "id_persona bigint, nombre_completo string"),
        "titulo_directores": spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 7)], "id_titulo bigint, id_persona bigint"),
        "titulo_actores": spark.createDataFrame(
            [(1, 3, 4), (1, 2, 9), (2, 4, 1), (3, 5, 2)], "id_titulo bigint, id_persona bigint, orden_credito int"),
    }
    for _ in range(2):
        tables = merge_people(tables)
        assert sorted(r["id_persona"] for r in tables["personas"].collect()) == [2, 4, 6, 7]
        assert sorted(map(tuple, tables["titulo_directores"].collect())) == [(1, 2), (2, 2), (3, 7)]
        assert sorted(map(tuple, tables["titulo_actores"].collect())) == [(1, 2, 4), (2, 4, 1), (3, 4, 2)]
