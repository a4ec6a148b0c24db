"""Digests of full licence texts in canonical form, with and without their titles and appendices."""

#: SPDX identifiers and SHA-256 digests.
FULL_TEXTS = [
    ("Apache-2.0", "160abd1ce958c5a605580b4bcf5f3e05f49d4c3a99226115665e56b10b6b0105"),
    ("Apache-2.0", "29d0c0f694979701dd52534d5d69d609d14f6a053b421e2fafb56771894aa3bf"),
    ("Apache-2.0", "f17522bdb83bbcd761d7307d14dd40fe4b472b7d9c07fd2fef2fc63be2519fe4"),
    ("BSD-2-Clause", "23d7258e25bd67982ccec4b5bfc05631a20f8ee5bd5fe7eb70694c100aae88d2"),
    ("BSD-2-Clause", "447686a56472ea2e9713ca89034ee666e6646bd1a33eba38690cb875708663e2"),
    ("BSD-2-Clause", "986c3c3199a93b916c8f2e0aeed57819bcbdcb2cd9d99902dcc9d74b53f93a74"),
    ("BSD-2-Clause", "a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30"),
    ("BSD-3-Clause", "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("BSD-3-Clause", "53075742228962c7ea381b8242c64602fa32e7b8f52facb6d13ee4f9c596ddfa"),
    ("BSD-3-Clause", "9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2"),
    ("BSD-3-Clause", "cc65957a28f15bbcef5b0c23770aae3bd8462cb25904250f77a812ab3b2efe15"),
    ("BSD-3-Clause", "f94931e221f919e6cec5ca99e0ea7da1912b2c7d805cdaee8baf508c248bc1af"),
    ("CC0-1.0", "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f"),
    ("GPL-1.0-only", "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc"),
    ("GPL-1.0-only", "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70"),
    ("GPL-1.0-only", "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224"),
    ("GPL-2.0-only", "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808"),
    ("GPL-2.0-only", "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34"),
    ("GPL-2.0-only", "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821"),
    ("GPL-3.0-only", "5705ad5a33792a065feda629f2640c63f0ec9b1dd1c1c991ede92050eb26bfdc"),
    ("GPL-3.0-only", "7070b32ed743efe8b6d87440c2d569e09fb7f02087bd1253d2bc36353aeae588"),
    ("GPL-3.0-only", "c3a61fbd56c67082edc0dbea1af43a9ac92d107b35091e88f929121fccfdad83"),
    ("LGPL-2.0-only", "35bb16dc20a678eb8a681a1f9d2bdac80ce6c0821ca97f2cd5e3a32f38baeac6"),
    ("LGPL-2.0-only", "75ed261a505d357a83b4dd9cec29dca2425f7140b563f720c6509db059a62d5d"),
    ("LGPL-2.0-only", "77a17c8586ad4a15f4c4a26f2d3ce87ea2e9ddfba1f8d2b714dd33eb7a1f65f6"),
    ("LGPL-2.1-only", "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4"),
    ("LGPL-2.1-only", "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891"),
    ("LGPL-2.1-only", "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df"),
    ("LGPL-3.0-only", "b9d017245d5b6307f6fc2b6dc02be9744eb7e632f313cf7b809a2cd3996db0f6"),
    ("MPL-1.1", "cbbde7eeab9b4d180dc00b34252f800e97fb1cddbab38ed8c0c73b956dc2cbf6"),
    ("MPL-2.0", "c3832e2024f07e2bb6261325a5e47f57f66f93682562a497fbbbc297440829fa"),
]
