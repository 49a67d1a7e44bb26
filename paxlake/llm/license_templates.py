"""Text templates for common licenses and license notices, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``marks`` are required exact phrases that distinguish it from similar licenses."""

    license: str
    category: str
    text: str
    marks: tuple[str, ...] = ()


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

_NOTICES = (
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate(
        "MIT", "permissive", "Released under the MIT License", ("MIT License",)
    ),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD} {_BSD_THIRD_CLAUSE}",
        ("endorse or promote",),
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE, ("Apache License", "2.0")),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA, ("Mozilla Public License", "2.0")),
    *(
        LicenseTemplate(
            spdx_id,
            "copyleft",
            template_text.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for spdx_id, name, version in _GNU_LICENSES
        for template_text in (_GNU, "Licensed under the {name}, version {version}")
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", category, f"Licensed under {name}", (name,))
        for code, terms, category in _CREATIVE_COMMONS
        for name in (f"CC {code} 4.0", f"Creative Commons {terms} 4.0")
    ),
    LicenseTemplate(
        "CC0-1.0",
        "public domain",
        "CC0 1.0 Universal Public Domain Dedication",
        ("CC0",),
    ),
    LicenseTemplate(
        "Unlicense",
        "public domain",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Source files often use an SPDX tag instead of the full license notice.
_SPDX_TAGS = {
    f"SPDX-License-Identifier: {notice.license}": notice for notice in _NOTICES
}

TEMPLATES = (
    *_NOTICES,
    *(notice._replace(text=tag, marks=(tag,)) for tag, notice in _SPDX_TAGS.items()),
    LicenseTemplate(
        "All-Rights-Reserved",
        "restricted",
        "All rights reserved",
        ("All rights reserved",),
    ),
)
