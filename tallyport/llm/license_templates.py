"""Notice templates for common licenses, labeled with their SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice to match. ``terms`` is permissive, copyleft or restricted."""

    license_id: str
    terms: str
    text: str


# Standard license excerpts that appear in licensed works.
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
    file except in compliance with the License."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
    as published by the Free Software Foundation, either version {version} of the License"""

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


def _generate_templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate(
        "Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0"
    )
    yield LicenseTemplate("Apache-2.0", "permissive", _APACHE)
    yield LicenseTemplate("MIT", "permissive", "Released under the MIT License")
    yield LicenseTemplate("MIT", "permissive", "Licensed under the MIT License")
    yield LicenseTemplate("MIT", "permissive", _MIT)
    yield LicenseTemplate("ISC", "permissive", _ISC)
    yield LicenseTemplate("BSD-2-Clause", "permissive", _BSD)
    yield LicenseTemplate("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}")
    yield LicenseTemplate("Unlicense", "permissive", _UNLICENSE)
    yield LicenseTemplate(
        "CC0-1.0", "permissive", "CC0 1.0 Universal Public Domain Dedication"
    )
    yield LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA)
    for license_id, name, version in _GNU_LICENSES:
        yield LicenseTemplate(
            license_id, "copyleft", f"licensed under the {name}, version {version}"
        )
        yield LicenseTemplate(
            license_id, "copyleft", _GNU.format(name=name, version=version)
        )
    for code, name, terms in _CREATIVE_COMMONS:
        notice = f"licensed under a Creative Commons {name} 4.0 International License"
        yield LicenseTemplate(f"CC-{code}-4.0", terms, f"licensed under CC {code} 4.0")
        yield LicenseTemplate(f"CC-{code}-4.0", terms, notice)
    yield LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved"
    )


TEMPLATES = tuple(_generate_templates())
