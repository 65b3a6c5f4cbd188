SELECT request_id, run_id, tlx, tly, brx, bry, (brx - tlx) * (tly - bry) AS common_area,
    common_area / run_area AS f, common_area / request_area AS request_share
FROM common_areas
