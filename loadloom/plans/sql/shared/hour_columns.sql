hours[1] AS h00, hours[2] AS h01, hours[3] AS h02, hours[4] AS h03, hours[5] AS h04, hours[6] AS h05,
hours[7] AS h06, hours[8] AS h07, hours[9] AS h08, hours[10] AS h09, hours[11] AS h10, hours[12] AS h11,
hours[13] AS h12, hours[14] AS h13, hours[15] AS h14, hours[16] AS h15, hours[17] AS h16, hours[18] AS h17,
hours[19] AS h18, hours[20] AS h19, hours[21] AS h20, hours[22] AS h21, hours[23] AS h22, hours[24] AS h23
