"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """A reference text for a licence: a short notice, a standard header or the full text."""

    license: str
    text: str


# Maps each SPDX identifier to the names used in licence notices.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "PSF-2.0": ["Python Software Foundation License Version 2"],
    "Artistic-1.0": ["Artistic License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation, either {} of the License, or (at your option) any later version."
)
_GFDL_HEADER = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the {} or any "
    "later version published by the Free Software Foundation"
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)

# Grant clauses and standard headers, quoted from the licences.
_LICENSE_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": (
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions:"
    ),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        'software and accompanying documentation covered by this license (the "Software") to use, reproduce, '
        "display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, "
        "and to permit third-parties to whom the Software is furnished to do so, all subject to the following:"
    ),
    "MPL-1.1": (
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may '
        "not use this file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx_id, f"Licensed under {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx_id, f"under the {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(spdx_id, _GNU_HEADER.format(*names[0].split(", ")))
        for spdx_id, names in _LICENSE_NAMES.items()
        if "GPL" in spdx_id
    ),
    *(
        LicenseTemplate(spdx_id, _GFDL_HEADER.format(names[0]))
        for spdx_id, names in _LICENSE_NAMES.items()
        if "GFDL" in spdx_id
    ),
    *(LicenseTemplate(spdx_id, text) for spdx_id, text in _LICENSE_CLAUSES.items()),
)
