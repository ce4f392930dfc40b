"""Text templates for common licenses and their notices, by SPDX identifier."""

from dataclasses import dataclass

# License families, from least to most restrictive.
FAMILIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")


@dataclass(frozen=True)
class Template:
    """One text variant of a license; ``family`` is one of :data:`FAMILIES`."""

    license: str
    family: str
    wording: str


_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# One-line notices and grant clauses for individual licenses.
_WORDINGS = {
    ("MIT", "permissive"): (
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    ("Apache-2.0", "permissive"): ("Licensed under the Apache License, Version 2.0.",),
    ("BSD-2-Clause", "permissive"): (
        "Released under the BSD 2-Clause License.",
        _BSD_TERMS,
    ),
    ("BSD-3-Clause", "permissive"): (
        "Released under the BSD 3-Clause License.",
        f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    ),
    ("ISC", "permissive"): (
        "Released under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    ("MPL-2.0", "copyleft"): (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("Unlicense", "public_domain"): (
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "public_domain"): (
        "Dedicated to the public domain under CC0 1.0.",
        "Licensed under CC0 1.0.",
    ),
}
_GNU_VERSIONS = {
    ("GPL", "General Public License"): ("2.0", "3.0"),
    ("LGPL", "Lesser General Public License"): ("2.1", "3.0"),
    ("AGPL", "Affero General Public License"): ("3.0",),
}
_GNU_WORDINGS = (
    "Licensed under the GNU {title}, version {version}.",
    "Licensed under the GNU {code} v{version}.",
    "Licensed under the {code} v{version}.",
    """you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free Software
    Foundation, either version {version} of the License""",
)
_CC_TERMS = {
    ("BY", "Attribution"): "permissive",
    ("BY-SA", "Attribution-ShareAlike"): "copyleft",
    ("BY-ND", "Attribution-NoDerivatives"): "restricted",
    ("BY-NC", "Attribution-NonCommercial"): "restricted",
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"): "restricted",
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"): "restricted",
}
_CC_WORDINGS = (
    "Licensed under CC {code} {version}.",
    "Licensed under a Creative Commons {title} {version}",
    "Available under the Creative Commons {title} License {version}",
)

_NOTICES = (
    *(
        Template(spdx_id, family, text)
        for (spdx_id, family), texts in _WORDINGS.items()
        for text in texts
    ),
    *(
        Template(
            f"{code}-{version}",
            "copyleft",
            text.format(code=code, title=title, version=version),
        )
        for (code, title), versions in _GNU_VERSIONS.items()
        for version in versions
        for text in _GNU_WORDINGS
    ),
    *(
        Template(
            f"CC-{code}-{version}",
            family,
            text.format(code=code, title=title, version=version),
        )
        for (code, title), family in _CC_TERMS.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
        for text in _CC_WORDINGS
    ),
)
_TAGS = dict.fromkeys(
    Template(t.license, t.family, f"SPDX-License-Identifier: {t.license}")
    for t in _NOTICES
)

TEMPLATES = (
    *_NOTICES,
    *_TAGS,
    Template("All-Rights-Reserved", "reserved", "All rights reserved."),
)

# Adding or removing any of these words changes or negates the license.
DISTINGUISHING_WORDS = frozenset(
    """mit apache bsd isc mozilla mpl gnu gpl lgpl agpl lesser affero unlicense cc cc0 nc nd sa attribution
    noncommercial noderivatives noderivs sharealike commercial endorse not no non never except prohibited""".split()
)
