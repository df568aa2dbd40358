"""Reference texts for common licenses, keyed by SPDX identifier."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseText(NamedTuple):
    """A reference text for a license: either a short notice or the license terms."""

    license: str
    text: str


# License names as they appear after "under" in a one-line notice.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Creative Commons license variants and the full names of their conditions.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# The standard GNU header template, and the name and version to substitute for each license.
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# The grants and conditions of the short licenses, without their warranty disclaimers.
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_TERMS = {
    "BSD-2-Clause": _BSD_TWO_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_TWO_CLAUSES} Neither the name of the copyright holder nor the names
        of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    yield from _TERMS.items()
    for license_id, names in _LICENSE_NAMES.items():
        for name in names:
            yield license_id, f"under {name}"
            yield license_id, f"under the terms of {name}"
    for license_id, header_args in _GNU_LICENSES.items():
        yield f"{license_id}-or-later", _GNU_HEADER.format(*header_args)
    for variant in _CC_VARIANTS:
        full_name = "-".join(
            _CC_CONDITIONS[condition] for condition in variant.split("-")
        )
        yield f"CC-{variant}-4.0", f"under CC {variant} 4.0"
        yield f"CC-{variant}-4.0", f"Creative Commons {full_name} 4.0"


LICENSE_TEXTS = tuple(LicenseText(*entry) for entry in _iter_license_texts())

# Every reference text contains one of these when lowercased. Only text near a keyword is compressed.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "unencumbered",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
)

# Words that, like version numbers, change what a license allows or which license is meant.
DISTINGUISHING_WORDS = frozenset(
    """affero lesser nc nd sa noncommercial noderivatives sharealike
    except neither never no non nor not only without""".split()
)
