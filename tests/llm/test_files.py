"""Archive conversion and licence inheritance on made-up archives and files."""

import gzip
import hashlib

import numpy as np
import pytest

from clickflow.llm import archives, licences
from clickflow.llm.elias_fano import EliasFano


def arc(version, pages, packed=False):
    """A small archive, made up for the test."""
    about = f"{version} 0 Example\n{archives.FIELDS[str(version)]}\n".encode()
    data = b"filedesc://a.arc 0.0.0.0 20000102030405 text/plain %d\n%s\n" % (len(about), about)
    for number, payload in pages:
        block = b"HTTP/1.0 200 OK\r\nX-Crawl-Number: %d\r\n\r\n%s" % (number, payload)
        extra = b"" if version == 1 else b"200 - - 0 a.arc "
        data += b"http://a.example/%d 192.0.2.1 20000102 text/html %s%d\n%s\n" % (number, extra, len(block), block)
    return gzip.compress(data) if packed else data


def test_converted_records_round_trip(spark):
    long, other = b"a\r\n\r\nb" * 300, "é".encode() * 700
    content = [("1.arc", arc(1, [(1, long), (2, b""), (3, b"short")])), ("2.arc.gz", arc(2, [(4, long), (5, other), (6, b"short")], True)), ("3.arc", b""), ("4.arc", None)]
    found = {r.number: r for r in archives.converted_records(spark.createDataFrame(content, "path string, content binary")).collect()}
    expected = {1: (long, "revisit", 4), 2: (b"", "response", None), 3: (b"short", "response", None),
                4: (long, "response", None), 5: (other, "response", None), 6: (b"short", "response", None)}
    assert {n: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for n, r in found.items()} == {
        n: (len(p), hashlib.sha1(p).hexdigest(), kind, to) for n, (p, kind, to) in expected.items()}


def test_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="cut short"):
        list(archives.read_arc(arc(1, [(1, b"payload")])[:-5]))


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("LICENSE", "The MIT License (MIT)"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/b/c/x.txt", "text"),
             ("a/y.txt", None), ("a/b/z.txt", "first\nLicensed under CC BY-NC 4.0.\n"), (None, "text"), ("a/b/c/x.txt", "text")]
    found = licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(found) == len(files)
    assert {r.path: (r.licence, r.source) for r in found} == {
        "LICENSE": ("MIT", "own"), "a/b/COPYING": ("Apache-2.0", "own"), "a/b/c/x.txt": ("Apache-2.0", "inherited"),
        "a/y.txt": ("MIT", "inherited"), "a/b/z.txt": ("CC-BY-NC-4.0", "own"), None: (None, None)}


@pytest.mark.parametrize(("text", "licence"), [
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
    ("Released under the MIT License.", "MIT"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("// SPDX-License-Identifier: MIT", "MIT"),
    ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
     "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\n# More", "GPL-3.0-or-later"),
    ("Copyright 2020 A. Author. Released under the MIT licence.", "MIT"),
    ("Licensed under CC BY 3.0.", None),
    ("SPDX-License-Identifier: ISC", None),
    ("Mit.\nWe compared it with a tool under the MIT License and found it slow.", None),
])
def test_usual_wordings_of_notices(text, licence):
    assert licences.Notices(licences.NOTICES).closest(f"Some words first\n{text}\nand some after.")[0] == licence


def test_elias_fano_finds_successors():
    draw = np.random.default_rng(1)
    for n, below in [(0, 10), (1, 1), (1000, 5000), (3000, 1 << 48)]:
        values = np.sort(draw.integers(0, below, n)).astype(np.uint64)
        wanted = np.concatenate((values, draw.integers(0, below, 200).astype(np.uint64)))
        coded = EliasFano(EliasFano.encode(values, below))
        place = coded.successor(wanted)
        assert (coded.values() == values).all() and (place == np.searchsorted(values, wanted)).all()
        assert (coded.at(place, wanted) == np.isin(wanted, values)).all()
