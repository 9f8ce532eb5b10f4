"""The license scan, on made-up documents."""

import pyarrow as pa

from creditscope.llm import licenses


def test_notices_are_found_with_small_changes_and_nothing_else(spark):
    filler = " ".join(f"w{k}" for k in range(400))
    mit = licenses.NOTICES[1][1]
    rows = [(1, f"{filler}\nreleased under\nthe MIT license! {filler}", "x"), (2, filler, "x"), (3, None, "x"), (4, "", None),
            (5, f"a {mit.replace('Permission is', 'Consent is')} b", "x"), (6, " ".join(mit.split()[:14]), "x"),
            (7, f"{licenses.NOTICES[0][1]} {licenses.NOTICES[4 - 2][1]} {licenses.NOTICES[0][1]}", "x"), (None, licenses.NOTICES[3][1], "x")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert sorted(((r.doc_id, r.license) for r in found), key=str) == sorted(
        [(1, "MIT"), (5, "MIT"), (7, "MIT"), (7, "Apache-2.0"), (7, "MIT"), (None, "GPL-3.0-only")], key=str)
    assert {r.passage for r in found if r.doc_id == 1} == {"released under\nthe MIT license"}
    assert all(0.8 <= r.containment < 1 for r in found if r.doc_id == 5)
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bands_keep_the_chance_of_a_miss():
    for similarity in (0.2, 0.5, 0.9):
        bands = licenses.bands_needed(similarity)
        assert (1 - similarity) ** bands <= licenses.MISS < (1 - similarity) ** (bands - 1)


def licenses_in(*texts):
    return [{licenses.NOTICES[notice][0] for text, notice, _, _ in licenses.find_notices(pa.array(texts)) if text == k}
            for k in range(len(texts))]


def test_similar_licenses_are_told_apart():
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd_2, bsd_3 = (next(text for name, text in licenses.NOTICES if name == wanted) for wanted in ("BSD-2-Clause", "BSD-3-Clause"))
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.")
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy"
    lesser = gnu.format("Lesser General", "3")
    assert licenses_in(gnu.format("General", "2"), gnu.format("General", "3"), lesser, gnu.format("Affero General", "3"),
                       bsd_2, bsd_3, isc, mpl, f"{gnu.format('General', '2')} {lesser}") == [
        {"GPL-2.0-or-later"}, {"GPL-3.0-or-later"}, {"LGPL-3.0-or-later"}, {"AGPL-3.0-or-later"},
        {"BSD-2-Clause"}, {"BSD-3-Clause"}, {"ISC"}, {"MPL-2.0"}, {"GPL-2.0-or-later", "LGPL-3.0-or-later"}]


def test_a_notice_with_inserted_words_is_found_at_every_position():
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction")
    filler = [f"w{k}" for k in range(90)]
    assert licenses_in(*(" ".join([*filler[:k], mit, *filler]) for k in range(60))) == [{"MIT"}] * 60
