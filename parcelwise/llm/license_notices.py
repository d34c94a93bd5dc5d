"""Default phrases and templates for the license scan."""

# Phrases that identify a license when their words appear consecutively, mapped to license labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Sentences from the standard notices of common licenses, keyed by license label.
TEMPLATES = {
    "agpl-3": [
        "Licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ],
    "all-rights-reserved": ["All rights reserved"],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License"
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication"],
    "gpl-2": [
        "Licensed under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 2 of the License",
    ],
    "gpl-3": [
        "Licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ],
    "lgpl-3": [
        "Licensed under the GNU Lesser General Public License, version 3",
        "under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
