"""Record linkage tests, checked against plain Python set merging. All owners and addresses are synthetic."""

import random
from itertools import combinations

from levybook.linkage.entities import owner_entity_resolution, resolve_entities
from levybook.linkage.owners import owner_networks
from levybook.linkage.sites import LINK_COLUMNS, parcel_assemblages
from levybook.plans.roll import clean_roll
from tests.builders import make_raw_roll
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    group_by_key,
    merge_overlapping_sets,
    normalize_text,
)


def test_owner_networks(spark, any_county):
    rows = [
        row
        for row in run_reference_query(any_county, "assessor_roll_ingest")
        if normalize_text(row["owners_name"])
    ]
    parcels_by_owner = group_by_key(
        (normalize_text(row["owners_name"]), row["parcel_no"]) for row in rows
    )
    owners_by_address = group_by_key(
        (
            (
                normalize_text(row["owners_address_1st_line"]),
                (normalize_text(row["owners_zip_code"]) or "")[:5],
            ),
            normalize_text(row["owners_name"]),
        )
        for row in rows
    )
    owner_groups = [
        owners for address, owners in owners_by_address.items() if all(address)
    ]
    expected = [
        (
            owner,
            min(network),
            len(network),
            len(
                {
                    parcel_no
                    for member in network
                    for parcel_no in parcels_by_owner[member]
                }
                - {None}
            ),
        )
        for network in merge_overlapping_sets(
            [*owner_groups, *([owner] for owner in parcels_by_owner)]
        )
        for owner in network
    ]
    assert_same_rows(owner_networks(spark, any_county), expected)


def test_parcel_assemblages(spark, any_county):
    parcels = {
        row["parcel_no"]: row
        for row in run_reference_query(any_county, "current_parcels")
    }
    taxes = {
        row["parcel_no"]: row["tax"]
        for row in run_reference_query(any_county, "parcel_taxes")
        if row["tax"] is not None
    }
    parcels_by_link = group_by_key(
        ((col, row[col]), parcel_no)
        for parcel_no, row in parcels.items()
        for col in LINK_COLUMNS
        if (row[col] or "").strip(" ")
    )
    expected = []
    for site in merge_overlapping_sets(
        members for members in parcels_by_link.values() if len(members) > 1
    ):
        valid_parcels = [
            parcel_no
            for parcel_no in site
            if parcel_no in taxes and (parcels[parcel_no]["acres_clean"] or 0) > 0
        ]
        tax = sum(taxes[parcel_no] for parcel_no in valid_parcels)
        acres = sum(parcels[parcel_no]["acres_clean"] for parcel_no in valid_parcels)
        totals = (tax, acres, tax / acres) if valid_parcels else (None, None, None)
        expected += [(parcel_no, min(site), len(site), *totals) for parcel_no in site]
    assert expected
    assert_same_rows(parcel_assemblages(spark, any_county), expected)


def test_merges_name_variants_but_not_distinct_owners(spark):
    entities = [
        [
            ("QUORVANE TELSIMA", "1 ELM ST"),
            ("TELSIMA QUORVANE", "9 OAK ST"),
            ("QUORVANÉ, TELSIMA TR", None),
            ("QUORVANE TELSMA", "1 ELM ST"),
            ("TELSIMA KUORVANE", "9 OAK ST"),
        ],
        [("QUORVANE TELSINA", "5 FAR RD")],
        [("QUORVANE TELSIMA JR", "1 ELM ST")],
        [("BRISKETH OLMUND", "1 ELM ST")],
        [("ZANDRIL FUND 1 LLC", "7 MALL WAY"), ("ZANDRIL FUND 1 L.L.C.", "8 MALL WAY")],
        [("ZANDRIL FUND 2 LLC", "7 MALL WAY")],
        [("SMITH LLC", "2 DOCK RD")],
        [("SMITH INC", "4 MILL RD")],
        [("THE SMITH LIVING TRUST", "6 POND RD")],
        [("ACME FUND A LLC", "7 MALL WAY")],
        [("ACME FUND B LLC", "7 MALL WAY")],
        [("GARCIA MARIA", "3 ASH LN")],
        [("GARCIA MARIO", "3 ASH LN")],
        [("JONES ROBERT", "8 FIR CT"), ("JONES ROBERT FAMILY TRUST", "8 FIR CT")],
        [("XU LI", "3 ASH LN")],
        [("XU LU", "3 ASH LN")],
        [("THE TRUST", None)],
        [("???", None)],
    ]
    rows = [
        {
            "owners_name": name,
            "owners_address_1st_line": street,
            "owners_zip_code": "11111",
        }
        for mentions in [*entities, [(None, "1 ELM ST"), ("  ", "1 ELM ST")]]
        for name, street in [mentions[0], *mentions]
    ]
    expected = [
        (name, names[0][0], len(names), len(names) + 1)
        for names in entities
        for name, _ in names
    ]
    assert_same_rows(resolve_entities(clean_roll(make_raw_roll(spark, rows))), expected)


def test_precision_and_recall_on_synthetic_name_variants(spark):
    rng = random.Random(11)
    words = [
        "".join(rng.choice("BDGKLMNRSTV") + rng.choice("AEIOU") for _ in range(3))
        for _ in range(900)
    ]
    rows, person_by_name = [], {}
    for person in range(600):
        # A third of names use a few common words, so unrelated people collide in reverse order. Two people share each address.
        last, first = rng.sample(words[:15] if person % 3 == 0 else words, 2)
        name = f"{last} {first}"
        address = f"{person // 2} ELM ST"
        typo_index = rng.randrange(6)
        variants = [
            f"{first} {last}",
            f"{last}, {first} FAMILY TRUST",
            name[:typo_index] + "X" + name[typo_index + 1 :],
        ]
        spellings = [name, *rng.sample(variants, 2)]
        if not person_by_name.keys() & set(spellings):
            person_by_name |= dict.fromkeys(spellings, person)
            streets = [
                address,
                address,
                rng.choice([address, address, address, f"{person} NEW RD"]),
            ]
            rows += [
                {"owners_name": spelling, "owners_address_1st_line": street}
                for spelling, street in zip(spellings, streets)
            ]
    resolved_df = resolve_entities(
        clean_roll(
            make_raw_roll(spark, ({**row, "owners_zip_code": "11111"} for row in rows))
        )
    )

    def build_pairs(memberships):
        return {
            pair
            for names in group_by_key(memberships).values()
            for pair in combinations(sorted(names), 2)
        }

    predicted_pairs = build_pairs(resolved_df.select("entity", "owner").collect())
    true_pairs = build_pairs(map(reversed, person_by_name.items()))
    precision = len(predicted_pairs & true_pairs) / len(predicted_pairs)
    recall = len(predicted_pairs & true_pairs) / len(true_pairs)
    assert precision >= 0.99 and recall >= 0.9


def test_shared_deed_links_variants_of_single_token_name(spark):
    deeds = {"SMITH LLC": "7", "SMITH TRUST": "7", "SMITH INC": "8"}
    roll_df = clean_roll(
        make_raw_roll(
            spark,
            (
                {"owners_name": name, "owners_deed_number": deed}
                for name, deed in deeds.items()
            ),
        )
    )
    assert dict(
        resolve_entities(roll_df).select("owner", "name_count").collect()
    ) == dict(zip(deeds, [2, 2, 1]))


def test_each_owner_maps_to_one_entity_with_most_frequent_name_as_canonical(
    spark, any_county
):
    rows_by_owner = group_by_key(
        (normalize_text(row["owners_name"]), row)
        for row in run_reference_query(any_county, "assessor_roll_ingest")
    )
    resolved = owner_entity_resolution(spark, any_county).collect()
    assert sorted(row.owner for row in resolved) == sorted(
        rows_by_owner.keys() - {None}
    )
    owners_by_entity = group_by_key((row.entity, row.owner) for row in resolved)
    assert len(owners_by_entity) < len(resolved)
    for _, entity, name_count, row_count in resolved:
        names = owners_by_entity[entity]
        assert entity == min(names, key=lambda name: (-len(rows_by_owner[name]), name))
        assert (name_count, row_count) == (
            len(names),
            sum(len(rows_by_owner[name]) for name in names),
        )
