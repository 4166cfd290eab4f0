SELECT row_id, at_t AS att, sprint, t_mobile, verizon FROM wifi_feed
