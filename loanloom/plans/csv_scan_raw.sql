SELECT
    c[1] AS _c0, c[2] AS _c1, c[3] AS _c2, c[4] AS _c3, c[5] AS _c4, c[6] AS _c5, c[7] AS _c6,
    c[8] AS _c7, c[9] AS _c8, c[10] AS _c9, c[11] AS _c10, c[12] AS _c11, c[13] AS _c12, c[14] AS _c13,
    c[15] AS _c14, c[16] AS _c15, c[17] AS _c16, c[18] AS _c17, c[19] AS _c18, c[20] AS _c19, c[21] AS _c20,
    c[22] AS _c21, c[23] AS _c22, c[24] AS _c23, c[25] AS _c24, c[26] AS _c25, c[27] AS _c26, c[28] AS _c27,
    c[29] AS _c28, c[30] AS _c29, c[31] AS _c30, c[32] AS _c31, c[33] AS _c32, c[34] AS _c33, c[35] AS _c34,
    c[36] AS _c35, c[37] AS _c36, c[38] AS _c37, c[39] AS _c38, c[40] AS _c39, c[41] AS _c40, c[42] AS _c41,
    c[43] AS _c42, c[44] AS _c43, c[45] AS _c44, c[46] AS _c45, c[47] AS _c46, c[48] AS _c47, c[49] AS _c48,
    c[50] AS _c49, c[51] AS _c50, c[52] AS _c51, c[53] AS _c52, c[54] AS _c53, c[55] AS _c54, c[56] AS _c55
FROM feed_cells
