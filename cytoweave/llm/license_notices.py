"""Text templates for the names and notices of common licenses."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Notice(NamedTuple):
    label: str
    text: str


# Each license's standard notice, as (opening phrase, continuation).
_STANDARD_NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        '(the "License"); you may not use this file except in compliance with the License. You may obtain a copy of '
        "the License at",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "provided that the following conditions are met: Redistributions of source code must retain the above "
        "copyright notice, this list of conditions and the following disclaimer.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        'and associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    "mpl-2.0": (
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
}
# GNU and Creative Commons license names. Within each family, the notices differ only in the name.
_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _generate_templates() -> Iterator[Notice]:
    yield Notice("cc0", "CC0 1.0 Universal")
    yield Notice("mit", "MIT License")
    for label, (opening, continuation) in _STANDARD_NOTICES.items():
        yield Notice(label, opening)
        yield Notice(label, f"{opening} {continuation}")
    for label, name in _GNU_NAMES.items():
        yield Notice(label, f"under the {name}")
        yield Notice(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name}",
        )
    for label, name in _CREATIVE_COMMONS_NAMES.items():
        yield Notice(label, label)
        yield Notice(
            label, f"licensed under a Creative Commons {name} 4.0 International License"
        )
        # Before version 4.0, NoDerivatives was called NoDerivs.
        for spelling in dict.fromkeys(
            [name, name.replace("NoDerivatives", "NoDerivs")]
        ):
            yield Notice(label, f"Creative Commons {spelling}")
    for label in ("cc0", *_STANDARD_NOTICES, *_GNU_NAMES, *_CREATIVE_COMMONS_NAMES):
        yield Notice(label, f"SPDX-License-Identifier: {label}")


TEMPLATES = tuple(_generate_templates())
