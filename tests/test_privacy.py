"""Tests for PII detection and masking in event text. All names, addresses and numbers are synthetic."""

from tests.support import collect_multiset, collect_dicts, make_df, make_record
from vigilake.operators.privacy import mask_contacts, find_person_names


def make_events_df(spark, *events):
    return make_df(
        spark,
        "processed_history",
        [make_record(adverse_event=event) for event in events],
    )


def test_masks_and_counts_pii_including_at_end_of_long_text(spark):
    padding = "x" * 500_000
    expected = {
        "Rash (a.b@site.example.org, c@d.example)": (
            "Rash ([EMAIL], [EMAIL])",
            2,
            0,
            0,
        ),
        "+49 30 1234-567 - dob: 1980-02-03": ("[PHONE] - [DOB]", 0, 1, 1),
        "+12345678@site.example": ("+[EMAIL]", 1, 0, 0),
        f"{padding} DOB1980-02-03": (f"{padding} [DOB]", 0, 0, 1),
    }
    masked_df = mask_contacts(
        make_events_df(spark, *expected, None, "Pain @ night, +1234567, a@b")
    )
    assert set(
        collect_multiset(masked_df, "masked_event", "emails", "phones", "birth_dates")
    ) == set(expected.values())


def test_distinguishes_person_names_from_capitalized_terms(spark):
    with_names = {
        "Rash, seen by Dr. Okonkwo": (["Okonkwo"], "title"),
        "Headache (patient Élodie O'Brien)": (["Élodie O'Brien"], "introduction"),
        "Nausea, says Tamsin": (["Tamsin"], "introduction"),
        "Chest Pain Marta K. Lindqvist-Berg": (["Marta K. Lindqvist-Berg"], "capitals"),
        "mild rash " * 5000
        + "per Mrs Adeyemi and Ivo Tarn": (["Adeyemi", "Ivo Tarn"], "title"),
    }
    without_names = [
        "Rash",
        "Headache",
        "Nausea",
        "Severe chest pain",
        "Chest Pain",
        "Patient Headache",
        "CHEST PAIN",
        " ",
        "Stevens Johnson syndrome",
        "Rash caused by Nausea",
    ]
    matches = collect_dicts(
        find_person_names(
            make_events_df(spark, *with_names, *with_names, *without_names)
        )
    )
    assert {
        row["adverse_event"]: (row["names"], row["evidence"]) for row in matches
    } == with_names
    assert len(matches) == 2 * len(with_names)


def test_detects_names_regardless_of_case_order_and_word_frequency(spark):
    with_names = {
        "Fall, patient JOHN SMITH": ["JOHN SMITH"],
        "Rash per dr. okonkwo": ["okonkwo"],
        "Seen by Dr.Meier": ["Meier"],
        "Rash - Smith, John": ["Smith, John"],
        "Itching, patient Mark Brown": ["Mark Brown"],
    }
    without_names = [f"brown mark on day {day}" for day in range(50)]
    without_names += [
        "MS relapse",
        "PATIENT FELL DOWN",
        "nausea",
        "vomiting",
        "Nausea, Vomiting",
    ]
    without_names += ["mild chest pain", "pt Chest Pain"]
    matches = collect_dicts(
        find_person_names(make_events_df(spark, *with_names, *without_names))
    )
    assert {row["adverse_event"]: row["names"] for row in matches} == with_names
