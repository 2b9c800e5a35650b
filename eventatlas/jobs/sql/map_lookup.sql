-- uses: period_comparison
SELECT pcode, curr_intensity AS curr, prev_intensity AS prev, intensity_change AS change,
       curr_events AS curr_ev, prev_events AS prev_ev
FROM period_comparison
